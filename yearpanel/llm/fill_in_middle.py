"""Rearrange texts for fill-in-the-middle training, and put them back together.

A text is cut into units, runs of ASCII letters and single other characters, and at two of their
borders into prefix, middle and suffix. Pieces of a bounded number of units travel to the task that
has their document, sorted by where they stand in the output. That task never holds a whole text: it
feeds the pieces to a digest as they come, and sorts them once more to restore the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before the parts of a rearranged text, by the place of the part in the original.
MARKS = (b"<P>", b"<M>", b"<S>")
PREFIX, MIDDLE, SUFFIX, SUMMARY = range(4)
#: Order of the parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Units of a piece.
PIECE = 8192
#: Bytes of pieces that are passed on together.
TOGETHER = 1 << 22

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def unit_borders(data: bytes) -> np.ndarray:
    """Offsets in UTF-8 ``data`` at which its units start, and its length."""
    codes = np.frombuffer(data, dtype=np.uint8)
    letters = _LETTERS[codes]
    starts = ~letters & (codes & 0xC0 != 0x80)
    starts[:1] |= letters[:1]
    starts[1:] |= letters[1:] & ~letters[:-1]
    return np.append(np.flatnonzero(starts), len(data))


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80))


def rearranged(data: bytes, draws: tuple[int, int, int, int], plain: int, suffix_first: int
               ) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Units, form, characters of prefix and middle, and the output of one text in pieces.

    The first two draws place the cuts, the others decide in percent whether the text stays plain
    and whether its suffix comes first. A text that holds a mark stays plain, and so does an empty one.
    """
    at = unit_borders(data)
    n = len(at) - 1
    cuts = sorted(d % (n + 1) for d in draws[:2])
    if not data or draws[2] % 100 >= 100 - plain or any(mark in data for mark in MARKS):
        return n, "plain", None, None, [data[at[k] : at[min(k + PIECE, n)]] for k in range(0, n, PIECE)] or [b""]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    bounds = (0, *cuts, n)
    pieces = []
    for part in FORMS[form]:
        first, last = bounds[part], bounds[part + 1]
        whole = [data[at[k] : at[min(k + PIECE, last)]] for k in range(first, last, PIECE)] or [b""]
        pieces += [MARKS[part] + whole[0], *whole[1:]]
    return n, form, *(_characters(data[at[a] : at[b]]) for a, b in ((0, cuts[0]), cuts)), pieces


_KEY = [("row_key", pa.int64()), ("id", pa.string())]
_OUTPUT = pa.schema([*_KEY, ("place", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("data", pa.binary())])
_SORTED = pa.schema([*_KEY, ("part", pa.int32()), *list(_OUTPUT)[2:], ("copies", pa.int64()), ("output_sha256", pa.string()),
                     ("output", pa.binary())])
_RESULT = pa.schema([_KEY[1], *list(_OUTPUT)[3:7], *list(_SORTED)[-2:], ("restored_sha256", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema, data: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``data`` is the place of their largest column."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[data] or b"") + 100
        if size > TOGETHER:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def output_pieces(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain: int = 10,
                  suffix_first: int = 20) -> DataFrame:
    """The output of each text in pieces: (row_key, id, place, n, form, prefix_chars, middle_chars, data).

    ``data`` of one ``row_key`` and ``id`` in order of ``place`` is the output. Draws come from the SHA-256 of seed and id,
    so a text is cut alike in every run. ``plain`` texts in 100 stay as they are, and of the others
    ``suffix_first`` in 100 start with their suffix.
    """
    name = F.col(id_col).cast("string")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name, F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for key, name, data, *numbers in _rows(batches):
                *about, found = rearranged(data, numbers, plain, suffix_first)
                for place, piece in enumerate(found):
                    yield key, name, place, *about, piece

        return _batches(pieces(), _OUTPUT, 7)

    return (df.select(F.xxhash64(name, text).alias("row_key"), name.alias("id"), text.cast("binary").alias("data"), *draws)
            .mapInArrow(run, _ddl(_OUTPUT)))


def fill_in_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain: int = 10,
                   suffix_first: int = 20, keep_output: bool = False) -> DataFrame:
    """Rearrange each text, and check that the result leads back to it.

    Returns one row for each row of ``df``: id, n (units), form ('plain', 'psm' or 'spm'),
    prefix_chars, middle_chars (null for plain texts), output_sha256, output and restored_sha256.
    ``output`` is null unless ``keep_output`` asks for it; only then does a task hold a whole text. A
    null text is empty. Rows that repeat id and text are worked on once and returned as often as they came.
    """
    def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            current, about, last, part, copies, digest, kept = None, (), -1, PREFIX, 0, None, []

            def summary() -> tuple:
                return *current, SUMMARY, 0, *about, None, copies, digest.hexdigest(), b"".join(kept) if keep_output else None

            for key, name, place, *rest, data in _rows(batches):
                if (key, name) != current:
                    if current:
                        yield summary()
                    current, about, last, part, copies, digest, kept = (key, name), rest, -1, PREFIX, 0, hashlib.sha256(), []
                copies += place == 0
                if place == last:
                    continue
                last = place
                digest.update(data)
                if keep_output:
                    kept.append(data)
                if about[1] != "plain" and data[:3] in MARKS:
                    part, data = MARKS.index(data[:3]), data[3:]
                yield key, name, part, place, None, None, None, None, data, None, None, None
            if current:
                yield summary()

        return _batches(parts(), _SORTED, 8)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            digest = hashlib.sha256()
            for _, name, part, _, *about, data, copies, output_sha256, output in _rows(batches):
                if part < SUMMARY:
                    digest.update(data)
                    continue
                for _ in range(copies):
                    yield name, *about, output_sha256, output, digest.hexdigest()
                digest = hashlib.sha256()

        return _batches(results(), _RESULT, 6)

    pieces = output_pieces(df, id_col, text_col, seed, plain, suffix_first)
    gathered = pieces.repartition("row_key").sortWithinPartitions("row_key", "id", "place")
    in_order = gathered.mapInArrow(digest_output, _ddl(_SORTED)).sortWithinPartitions("row_key", "id", "part", "place")
    done = in_order.mapInArrow(restore, _ddl(_RESULT))
    return done.withColumn("id", F.col("id").cast(df.schema[id_col].dataType))
