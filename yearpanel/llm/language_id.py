"""Tell the language of a text by its words, and by parts of words where these are unknown.

A known word scores each language by the logarithm of its frequency there. An unknown one falls back
to its longest character n-grams that are known in any language. A text's score is the mean over
its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the n-grams, from the first to try to the last. Words stand between spaces, which belong to them.
GRAMS = (5, 4, 3, 2, 1)
#: Texts that a language is learned from, about; each is read whole.
TEXTS = 10_000
#: Words that are kept for a language at most, and n-grams of each length.
ENTRIES = 50_000
#: Scores of words that a worker keeps.
WORDS_KEPT = 500_000


@dataclass(frozen=True)
class Languages:
    """Names in order of how much was learned of each, and log frequencies by n-gram length (0: whole words)."""

    names: list[str]
    known: dict[int, dict[str, np.ndarray]]


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    return WORD.findall(text.lower())


def grams_of(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def learn(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", texts: int = TEXTS,
          entries: int = ENTRIES) -> Languages:
    """Word and n-gram frequencies of each language in the rows that have a text and a label.

    A language with more than ``texts`` rows is learned from about so many, chosen by a hash of their
    ids. Only words and n-grams that make up one in ``entries`` of their kind are kept, so there are
    at most ``entries`` of them for each language and kind, and the result fits into every worker.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("text is not null and label is not null")
    # one row for each language
    numbers = F.broadcast(rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows")))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    chosen = rows.join(numbers, "label").where(place * F.col("rows") < F.lit(texts << 30).cast("decimal(38,0)")).select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counter] = {}
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts.setdefault((label, 0), Counter()).update(words_of(text))
        for label, _ in list(counts):
            for size in GRAMS:
                found = counts[label, size] = Counter()
                for word, n in counts[label, 0].items():
                    for gram in grams_of(word, size):
                        found[gram] += n
        for (label, size), found in counts.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([label] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()), pa.array(list(found), pa.string()),
                pa.array(list(found.values()), pa.int64())], names=["label", "size", "entry", "n"])

    counted = chosen.mapInArrow(run, "label string, size int, entry string, n long").groupBy("label", "size", "entry").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("label", "size").agg(F.sum("n").alias("total"))
    kept = counted.join(F.broadcast(totals), ["label", "size"]).where(F.col("n") * entries >= F.col("total")).toArrow().to_pylist()
    learned = {r["label"]: r["total"] for r in kept if r["size"] == 0}
    names = sorted(learned, key=lambda name: (-learned[name], name))
    place_of = {name: i for i, name in enumerate(names)}
    known: dict[int, dict[str, np.ndarray]] = {size: {} for size in (0, *GRAMS)}
    for r in kept:
        row = known[r["size"]].setdefault(r["entry"], np.full(len(names), -np.log(2 * entries), dtype=np.float32))
        row[place_of[r["label"]]] = np.log(r["n"] / r["total"])
    return Languages(names, known)


def word_scores(word: str, languages: Languages) -> np.ndarray | None:
    """Log frequencies of a word in each language, else the mean of those of its longest known n-grams; None if none is known."""
    whole = languages.known[0].get(word)
    if whole is not None:
        return whole
    for size in GRAMS:
        found = [row for gram in grams_of(word, size) if (row := languages.known[size].get(gram)) is not None]
        if found:
            return np.mean(found, axis=0)
    return None


class ScoreTable(dict):
    """Places of the words met so far in a growing table of their scores; place 0 is for words that nothing is known of."""

    def __init__(self, languages: Languages):
        super().__init__()
        self.languages = languages
        self.rows = np.zeros((1024, len(languages.names)), dtype=np.float32)
        self.used = 1

    def __missing__(self, word: str) -> int:
        scores = word_scores(word, self.languages)
        if scores is None:
            place = 0
        else:
            if self.used == len(self.rows):
                self.rows = np.concatenate((self.rows, np.zeros_like(self.rows)))
            place, self.used = self.used, self.used + 1
            self.rows[place] = scores
        self[word] = place
        return place

    def clear(self) -> None:
        super().clear()
        self.used = 1

    def judge(self, text: str) -> tuple[str, float]:
        """The most likely language of a text and how clearly it leads, from 0 to 1; 'und' without letters."""
        words = words_of(text)
        if not any(map(str.isalpha, words)) or not self.languages.names:
            return "und", 0.0
        places = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        places = places[places > 0]
        scores = self.rows[places].mean(axis=0, dtype=np.float64) if len(places) else np.zeros(len(self.languages.names))
        best = int(scores.argmax())
        return self.languages.names[best], float(1 / np.exp(scores - scores[best]).sum())


def identify(df: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score): the language of each row's whole text, one row for each row of ``df``.

    ``score`` is the share of the best language when the mean scores are turned into probabilities.
    A null text, one without letters, and any text if no language was learned get 'und' and 0. A text
    of letters that no language has gets the language that most was learned of.
    """
    table = df.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = ScoreTable(table.value)
        for batch in batches:
            judged = []
            for text in batch.column(1):
                judged.append(scores.judge(text.as_py() or ""))
                if len(scores) > WORDS_KEPT:
                    scores.clear()
            names, leads = zip(*judged) if judged else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(leads, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
