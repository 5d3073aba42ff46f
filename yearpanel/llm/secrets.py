"""Find secrets in documents, and tell copied examples from credentials that have one owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.staging import staged

#: Patterns of known kinds in the order in which their spans are listed, the group that holds the
#: secret itself, and the fewest characters that it must have.
KINDS: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings that may be a secret without saying so; they count only if the corpus shows one owner.
#: Addresses match first, as a whole, and are left out.
CANDIDATE = r"[A-Za-z]{2,}://[^\s]+|([A-Za-z0-9+/_=-]{20,})"
CANDIDATE_SCREEN = r"[A-Za-z0-9+/_=-]{20}"
#: Pairs of letters that make up most of a word in the languages of western Europe, and a fifth of a random string.
COMMON_PAIRS = """
ab ac ad ag ai al am an ar as at au av ay be ca ce ch ci ck co ct cu da de di do ea ec ed ee ef ei el em en er es et
eu ev ex fi fo ge ha he hi ho ht ia ic id ie if ig il im in io ir is it iv ke la ld le lf li ll lo ly ma me mi na nc
nd ne ng no ns nt od of ol om on or os ot ou ow pa pe po pr qu ra re ri rn ro rt ru sa sc se sh si so ss st ta te th
ti to tr ts tu ue uf ul un ur us ut ux ve we wh wi
""".split()
#: Numbers that are meant to be seen, such as those of orders.
UUID = "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
#: Parts that say nothing: numbers, up to three letters, and these together ("15", "of", "v2", "3rd").
PLAIN_PART = "[0-9]*[A-Za-z]{0,3}|[A-Za-z]{1,3}[0-9]+"
#: Characters that the random parts of a string must have in all.
RANDOM = 15
#: A string that more owners have, or that is in more repositories of one owner, is a copied example.
MAX_OWNERS, MAX_REPOS = 1, 20
MASK = "[SECRET]"

_SPAN = "array<struct<start:int,end:int,place:int,kind:string,value:string>>"


def _spans(text: Column, place: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches from left to right whose group has ``least`` characters; offsets count characters.

    Text between matches and the matches themselves alternate, so their lengths add up to offsets.
    """
    found = F.transform(
        F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        lambda x: F.struct(x["gap"].alias("gap"), F.length(x["whole"]).alias("size"), x["value"].alias("value")))
    none = F.array().cast(_SPAN)

    def step(so_far, x):
        start = so_far["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["size"]).alias("end"), F.lit(place).alias("place"),
                        F.lit(kind).alias("kind"), x["value"].alias("value"))
        kept = F.when(F.length(x["value"]) >= least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct((start + F.coalesce(x["size"], F.lit(0))).alias("at"), kept.alias("spans"))

    all_spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), all_spans).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of all kinds in ``KINDS``, by start and then by kind."""
    return F.array_sort(F.concat(*[_spans(text, i, kind, *rule) for i, (kind, rule) in enumerate(KINDS.items())]))


def unnamed_candidates(text: Column) -> Column:
    """Spans of random-looking strings: with letters, of eight different characters or more, and unlike words.

    A string is judged by its parts between separators, so that paths, dates, file names and titles in
    addresses stay out, whatever numbers they hold. A part is a word, also with a number at its end, if
    half or more of its pairs of letters are common ones. Of random keys with 20 letters and digits,
    fewer than 1 in 50 are missed.
    """
    spans = _spans(text, len(KINDS), "owned", CANDIDATE, 1, 20)

    def unlike_words(part: Column) -> Column:
        common = F.regexp_count(part, F.lit(f"(?i)(?={'|'.join(COMMON_PAIRS)})"))
        strange = 2 * common < F.regexp_count(part, F.lit("(?=[A-Za-z]{2})"))
        mixed = (F.length(F.regexp_replace(part, "[^0-9]+", "")) >= 3) & ~part.rlike("^([A-Za-z]+[0-9]+|[0-9]+[A-Za-z]+)$")
        return ~part.rlike(f"^({PLAIN_PART})$") & (strange | mixed)

    def random(s: Column) -> Column:
        value = s["value"]
        parts = F.filter(F.split(F.regexp_replace(value, UUID, "-"), "[^A-Za-z0-9]+"), unlike_words)
        return (value.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(value, ""))) >= 8)
                & (F.length(F.array_join(parts, "")) >= RANDOM))

    return F.when(text.rlike(CANDIDATE_SCREEN), F.filter(spans, random)).otherwise(F.array().cast(_SPAN))


def ownership(candidates: DataFrame, max_owners: int = MAX_OWNERS, max_repos: int = MAX_REPOS) -> DataFrame:
    """(secret, n_repos, n_owners, live) of each secret in ``candidates`` (secret, copy, repo, owner).

    A string that several owners have is an example that people copy, and so is one that its only
    owner has put into many repositories; any other looks live. Rows with equal ``copy`` are copies of one text and count once, since whoever
    copies a document doesn't own what is in it: if one owner holds every text with the secret, it is
    the only one; otherwise each text counts for the first of its holders. All counts are reduced in
    each task before anything moves, also for a string that a third of the corpus holds. A null owner
    counts as an owner.
    """
    held = candidates.select("secret", "copy", F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"),
                             F.coalesce(F.col("repo").cast("string"), F.lit("")).alias("repo")).distinct()
    most = (held.select("secret", "owner", "copy").distinct().groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("texts"))
            .groupBy("secret").agg(F.max("texts").alias("most")))
    counts = (held.groupBy("secret", "copy").agg(F.min(F.struct("owner", "repo")).alias("holder"))
              .groupBy("secret", "holder").agg(F.count(F.lit(1)).alias("texts"))
              .groupBy("secret", "holder.owner").agg(F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("repos"))
              .groupBy("secret").agg(F.sum("texts").alias("texts"), F.sum("repos").alias("n_repos"), F.count(F.lit(1)).alias("n_owners")))
    n_owners = F.when(F.col("most") == F.col("texts"), 1).otherwise(F.col("n_owners"))
    return (counts.join(most, "secret").select("secret", "n_repos", n_owners.alias("n_owners"))
            .withColumn("live", (F.col("n_owners") <= max_owners) & (F.col("n_repos") <= max_repos)))


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
         repo_col: str = "lang", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Secrets of each row's whole text: (id, text_key, spans, n_live), one row for each row of ``df``.

    ``spans`` holds start, end, kind and value of every secret: the known kinds, and unnamed strings
    whose ownership over the whole corpus makes them look live. ``n_live`` counts the spans that look
    live. A null text is empty. Rows that repeat both id and text get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = df.select(F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), F.col(repo_col).alias("repo"), text.alias("text"))
    found = staged(read.select("id", "owner", "repo", F.xxhash64("id", "text").alias("text_key"), F.xxhash64("text").alias("copy"),
                               known_secrets(F.col("text")).alias("known"), unnamed_candidates(F.col("text")).alias("unnamed")),
                   "secrets")
    each = (found.where("size(known) > 0 or size(unnamed) > 0")
            .select("text_key", "copy", "owner", "repo", F.explode(F.concat("known", "unnamed")).alias("span"))
            .withColumn("secret", F.xxhash64("span.value")))
    live = ownership(each, max_owners).where("live").select("secret")
    judged = (each.select("text_key", "secret", "span").distinct().join(live, "secret").groupBy("text_key")
              .agg(F.collect_list(F.when(F.col("span.kind") == "owned", F.col("span"))).alias("owned"),
                   F.count(F.lit(1)).alias("n_live")))
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    owned = F.filter(F.coalesce("owned", F.array().cast(_SPAN)), apart)
    return found.join(judged, "text_key", "left").select(
        "id", "text_key", F.array_sort(F.concat("known", owned)).alias("spans"), F.coalesce("n_live", F.lit(0)).alias("n_live"))


def mask_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repo_col: str = "lang") -> DataFrame:
    """``df`` with every secret in its text replaced by a mask; all rows and columns stay.

    Overlapping spans are masked as one. Texts without a secret are returned as they are.
    """
    found = staged(scan(df, id_col, text_col, owner_col, repo_col).where("size(spans) > 0")
                   .select("text_key", "spans").dropDuplicates(["text_key"]), "masks")
    # columns go by their place, so that none clashes with those used here
    given = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    text, name = (F.col(f"c{df.columns.index(c)}") for c in (text_col, id_col))

    def step(so_far, s):
        fresh = s["start"] >= so_far["at"]
        piece = F.when(fresh, F.concat(F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.concat(so_far["text"], piece).alias("text"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = given.withColumn("text_key", F.xxhash64(name, F.coalesce(text, F.lit("")))).join(found, "text_key", "left")
    return joined.select(*[F.when(F.col("spans").isNull(), text).otherwise(masked).alias(c) if c == text_col else F.col(f"c{i}").alias(c)
                           for i, c in enumerate(df.columns)])
