"""Count tokens without encoding: most words are known to be one token, only the rest is merged."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.bpe import SPLIT, WORDS_KEPT, merge


@dataclass(frozen=True)
class Vocabulary:
    """What counting needs from a tokenizer file."""

    merges: dict[tuple[bytes, bytes], int]
    tokens: frozenset[bytes]
    special: tuple[str, ...]


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for themselves,
    the others for the letters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str) -> Vocabulary:
    """Merges, tokens and special strings of a byte-level BPE tokenizer in JSON form."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    special = tuple(t["content"] for t in spec.get("added_tokens", []))
    data = lambda token: bytes(letters[c] for c in token)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return Vocabulary({(data(a), data(b)): i for i, (a, b) in enumerate(pairs)},
                      frozenset(data(t) for t in spec["model"]["vocab"] if t not in special), special)


def lone_tokens(vocabulary: Vocabulary) -> set[str]:
    """Strings of the vocabulary proven to come out as one token when a word consists of them.

    Each is split and merged as in a text. Parts of characters are left out: no word is one.
    """
    proven = set()
    for token in vocabulary.tokens:
        try:
            word = token.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if SPLIT.findall(word) == [word] and len(merge(token, lambda a, b: vocabulary.merges.get((a, b)))) == 1:
            proven.add(word)
    return proven


class WordCounts(dict):
    """Tokens of each word: 1 for proven words, merged and remembered for others."""

    def __init__(self, lone: set[str], merges: dict[tuple[bytes, bytes], int]):
        super().__init__(dict.fromkeys(lone, 1))
        self.lone, self.merges = lone, merges

    def __missing__(self, word: str) -> int:
        count = self[word] = len(merge(word.encode("utf-8", "replace"), lambda a, b: self.merges.get((a, b))))
        return count

    def trim(self) -> None:
        """Forget merged words once there are too many."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self.update(dict.fromkeys(self.lone, 1))


def count_tokens(df: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of each row's whole text; a null text is empty.

    A special string inside a text counts as its one token. One row comes back for each row of
    ``df``. The vocabulary is sent to each executor once; nothing is shuffled.
    """
    shared = df.sparkSession.sparkContext.broadcast((lone_tokens(vocabulary), vocabulary.merges))
    special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))) if vocabulary.special else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(*shared.value)
        for batch in batches:
            sizes, totals = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                parts = special.split(text) if special else [text]
                totals.append(len(parts) - 1 + sum(sum(map(counts.__getitem__, SPLIT.findall(p))) for p in parts))
                sizes.append(len(text.encode("utf-8", "replace")))
                counts.trim()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
