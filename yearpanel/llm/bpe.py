"""Byte-level byte-pair encoding and decoding with a table of ranks."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging; no token spans two matches.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words that a worker remembers before it starts anew; it bounds the worker's memory.
WORDS_KEPT = 1_000_000
#: Pieces up to which a plain search for the best pair is faster than a heap.
SHORT = 40

Rank = Callable[[bytes, bytes], int | None]


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, rank: Rank) -> list[bytes]:
    """Fold a word's bytes into tokens: the neighbours with the lowest rank merge until none has a rank.

    Of equal pairs the left one merges first. A long word takes time in proportion to n log n.
    """
    pieces = [word[i : i + 1] for i in range(len(word))]
    if len(pieces) > SHORT:
        return _merge_long(pieces, rank)
    ranks = [rank(a, b) for a, b in zip(pieces, pieces[1:])]
    while known := [r for r in ranks if r is not None]:
        at = ranks.index(min(known))
        pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        del ranks[at]
        if at:
            ranks[at - 1] = rank(pieces[at - 1], pieces[at])
        if at < len(ranks):
            ranks[at] = rank(pieces[at], pieces[at + 1])
    return pieces


def _merge_long(pieces: list[bytes], rank: Rank) -> list[bytes]:
    after = list(range(1, len(pieces) + 1))
    before = list(range(-1, len(pieces) - 1))
    waiting: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < len(pieces):
            found = rank(pieces[at], pieces[after[at]])
            if found is not None:
                heapq.heappush(waiting, (found, at, len(pieces[at]) + len(pieces[after[at]])))

    for i in range(len(pieces) - 1):
        offer(i)
    while waiting:
        found, at, size = heapq.heappop(waiting)
        right = after[at]
        if not pieces[at] or right >= len(pieces) or len(pieces[at]) + len(pieces[right]) != size:
            continue  # one of the two has merged with another piece since
        pieces[at], pieces[right] = pieces[at] + pieces[right], b""
        after[at] = after[right]
        if after[at] < len(pieces):
            before[after[at]] = at
        offer(at)
        offer(before[at])
    return [p for p in pieces if p]


class WordCodes(dict):
    """Ids of each word met so far, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        data = word.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else [self.ranks[p] for p in merge(data, lambda a, b: self.ranks.get(a + b))]
        code = self[word] = np.array(ids, dtype="<u4").tobytes()
        return code


def encode(df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids): the token ids of each row's whole text, packed as ``WordCodes`` packs them.

    A null text is empty and has no tokens. One row comes back for each row of ``df``, whatever its
    id. The table of ranks has the size of a vocabulary; it is sent to each executor once. Each
    distinct word is merged once in a worker, and nothing is shuffled.
    """
    table = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(table.value)
        for batch in batches:
            packed = []
            for text in batch.column(1):
                packed.append(b"".join(map(codes.__getitem__, SPLIT.findall(text.as_py() or ""))))
                if len(codes) > WORDS_KEPT:
                    codes.clear()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())],
                names=["id", "n_tokens", "ids"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``data``, the bytes that the ids of each row of ``encode`` stand for, piece by piece."""
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in table.value.items()}
        for batch in batches:
            ids = (np.frombuffer(x.as_buffer(), dtype="<u4").tolist() if x.is_valid else [] for x in batch.column("ids"))
            data = pa.array([b"".join(map(pieces.__getitem__, row)) for row in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, data], names=[*batch.schema.names, "data"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, data binary")
