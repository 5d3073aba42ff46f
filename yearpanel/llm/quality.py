"""Quality rules for documents: measure once, keep failures as bits, decide by policy afterwards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Name and failure condition of each rule, over the measures. A rule's position is its bit: only append.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "mostly_capitals": "2 * n_upper > word_chars and n_upper >= 20",
    "duplicate_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A named selection of rules; a document that fails one of them is rejected."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_passages"))
PROSE_V1 = Policy("prose-v1", tuple(RULES))


def _repeated_words(at: str) -> Column:
    """Words inside windows that occur at least twice in the text, the first occurrence included.

    ``at`` names a column with the hash and place of each window, ordered by hash.
    """
    same = lambda x, k: F.get(at, k)["hash"] == x["hash"]
    twice = F.transform(at, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["place"]))
    return F.aggregate(
        F.array_sort(F.array_compact(twice)), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words")),
        lambda s: s["words"])


def measure(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all but the text if not given) and the measures of each row's whole text.

    Words are runs of characters other than the ASCII space and U+0009 to U+000D; a null text has
    none. ``n_dup_lines`` counts lines with a word that equal an earlier line. Every measure is
    computed within its row; nothing is shuffled. Columns of ``df`` named like a measure are replaced.
    """
    kept = [c for c in (keep or [c for c in df.columns if c != text_col]) if c not in MEASURES]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, f"{SPACES}+"), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = df.select(*kept, text.alias("_text"), words.alias("_words")).select(
        *kept, F.transform("_words", lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"\P{Lu}+", "")).cast("long").alias("n_upper"))
    word = lambda i, k: F.get("_words", i + k)
    windows = F.when(F.size("_words") > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[word(i, k) for k in range(WINDOW)])))
    step = step.select(
        *kept, "word_chars", "n_symbols", "n_upper", F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), windows.alias("_windows"))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    step = step.withColumn("_at", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    repeats = F.when(F.col("_at").isNotNull(), _repeated_words("_at")).otherwise(0)
    # as a generator's output, measures are computed once: filters on them aren't rewritten to repeat their work
    return step.select(*kept, F.inline(F.array(F.struct(*MEASURES[:-1], repeats.cast("long").alias("n_repeat_words")))))


def failure_bits() -> Column:
    """One bit for each rule that a measured row fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, condition in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total


def ledger(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measures of each row and ``failed_rules``, the bits of all rules that it fails."""
    return measure(df, text_col, keep).withColumn("failed_rules", failure_bits())


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that would pass if it were dropped.

    Rows are first counted by their bits, of which there are few patterns; texts are not read again.
    """
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count(F.lit(1)).alias("rows"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                                for r in policy.rules]))
    return (patterns.select("bits", "rows", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("rows")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("rows")).otherwise(0)).alias("failed_alone")))


def keep_passing(df: DataFrame, policy: Policy = PROSE_V1, text_col: str = "text") -> DataFrame:
    """The rows of ``df``, with all their columns, that pass a policy."""
    names = [f"_column_{i}" for i in range(len(df.columns))]
    text = names[df.columns.index(text_col)]
    judged = ledger(df.toDF(*names), text, names).where(passes(policy))
    return judged.select(*[F.col(n).alias(c) for n, c in zip(names, df.columns)])
