"""Remove byte strings that an earlier document already has.

Every 50-byte string of a text gets an anchor, the smallest hash of the short strings inside it, so
equal strings have equal anchors wherever they stand. Neighbouring strings mostly share theirs. Only
strings whose anchor occurs in several documents are compared: Spark brings those of one anchor to
one task. There, a fingerprint sorts out strings that occur once, and a suffix array built by Lyndon
grouping orders the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.staging import staged
from yearpanel.llm.suffix_order import suffix_array
from yearpanel.llm.words import byte_string_hashes

LENGTH = 50
#: Bytes of the short strings whose hashes compete to be the anchor.
SHORT = 16
#: Strings that one row stands for at most; their marks fit into one 64-bit number.
RUN = 63
#: Documents whose anchors are counted before they move.
COUNTED_TOGETHER = 2000
#: Words of 64 bits in the filter of anchors that several documents have; it has 8 MB for any corpus.
FILTER_WORDS = 1 << 20
#: Parts of runs that share a suffix array; more only if one anchor has more.
SORTED_TOGETHER = 500


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: the anchor, the first string's start, their number."""
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    lowest, span, width = byte_string_hashes(data, SHORT), 1, length - SHORT + 1
    while span < width:  # smallest of 1, 2, 4, ... neighbours, then of all that a string holds
        step = min(span, width - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    starts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    counts = np.diff(np.append(starts, len(lowest)))
    if counts.max() > RUN:
        pieces = -(-counts // RUN)
        place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        counts = np.minimum(np.repeat(counts, pieces) - place * RUN, RUN)
        starts = np.repeat(starts, pieces) + place * RUN
    return lowest[starts], starts, counts


def _bytes(text) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), dtype=np.uint8)


def later_copies(docs: DataFrame) -> DataFrame:
    """(row_key): documents whose whole text a smaller id has too, so all of it repeats. Texts are compared by 128 bits of hashes."""
    same = ["hash", "second_hash"]
    hashed = docs.select("id", "row_key", F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("second_hash"))
    groups = hashed.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return hashed.join(groups, same).where("id > first").select("row_key").distinct()


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(anchor): those that occur in several documents.

    Anchors are counted for many documents at once before they move, so a frequent one moves as a few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), COUNTED_TOGETHER):
                found = [np.unique(anchors(_bytes(t), length)[0]) for t in batch.column("text")[at : at + COUNTED_TOGETHER]]
                anchor, documents = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(documents)], names=["anchor", "documents"])

    return (docs.select("text").mapInArrow(run, "anchor long, documents long").groupBy("anchor")
            .agg(F.sum("documents").alias("documents")).where("documents > 1").select("anchor"))


def anchor_filter(shared: DataFrame) -> np.ndarray:
    """One bit for each group of hashes that holds a shared anchor, reduced in Spark to a fixed number of words."""
    word, bit = F.pmod("anchor", F.lit(FILTER_WORDS)), F.expr("shiftleft(1L, cast(pmod(shiftright(anchor, 40), 64) as int))")
    words = shared.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, dtype=np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def _runs(docs: DataFrame, length: int, shared: DataFrame) -> DataFrame:
    """(anchor, id, row_key, start, strings): the bytes that each run of strings covers.

    Runs whose anchor only one document has are left out, but for a few that the filter can't tell.
    """
    bits = docs.sparkSession.sparkContext.broadcast(anchor_filter(shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = _bytes(batch.column("text")[i])
                anchor, starts, counts = anchors(data, length)
                hashes = anchor.view(np.int64)
                met = np.flatnonzero((bits.value[hashes % FILTER_WORDS] >> ((hashes >> 40) % 64)) & 1)
                anchor, starts, counts = anchor[met], starts[met], counts[met]
                raw, n = data.tobytes(), len(anchor)
                strings = [raw[a : a + c + length - 1] for a, c in zip(starts.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), pa.array([batch.column("id")[i].as_py()] * n, pa.int64()),
                    pa.array([batch.column("row_key")[i].as_py()] * n, pa.int64()), pa.array(starts.astype(np.int32)),
                    pa.array(strings, pa.binary())], names=["anchor", "id", "row_key", "start", "strings"])

    return docs.mapInArrow(run, "anchor long, id long, row_key long, start int, strings binary")


def first_owners(strings: list[bytes], ids: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Smallest id that has each ``length``-byte string of ``strings``, in order of string and start.

    A suffix array of all strings together brings equal ones side by side. The joint between two
    strings is a byte that UTF-8 never has.
    """
    data = b"\xff".join(strings)
    counts = np.array([len(x) - length + 1 for x in strings])
    owner = np.repeat(np.arange(len(strings)), counts)
    starts = np.arange(len(owner)) + owner * length
    number = np.full(len(data), -1)
    number[starts] = np.arange(len(starts))
    order = number[suffix_array(data)]
    order = order[order >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, dtype=np.uint8), length)[starts[order]]
    new = np.concatenate(([True], (windows[1:] != windows[:-1]).any(axis=1)))
    least = np.minimum.reduceat(ids[owner[order]], np.flatnonzero(new))
    first = np.empty(len(order), dtype=np.int64)
    first[order] = least[np.cumsum(new) - 1]
    return first


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of ``counts``, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def repeated_parts(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest parts of the texts whose strings all occur twice or more in them: text, first string, number of strings.

    Strings are told apart by their fingerprints. Two different strings with one fingerprint only
    make a part longer than need be.
    """
    sizes = np.array([len(x) for x in texts])
    counts = sizes - length + 1
    owner, place = np.repeat(np.arange(len(texts)), counts), _places(counts)
    hashes = byte_string_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), length)
    _, same, often = np.unique(hashes[(np.cumsum(sizes) - sizes)[owner] + place], return_inverse=True, return_counts=True)
    twice = often[same] > 1
    begins = np.flatnonzero(twice & np.concatenate(([True], ~twice[:-1] | (place[1:] == 0))))
    ends = np.flatnonzero(twice & np.concatenate((~twice[1:] | (place[1:] == 0), [True])))
    return owner[begins], place[begins], ends - begins + 1


def smallest_owners(texts: list[bytes], ids: np.ndarray, groups: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """``first_owners`` where equal strings only occur in texts of one group, and those stand together.

    Only parts with repeated strings are sorted, equal ones once, and none that is alone in its group.
    """
    counts = np.array([len(x) - length + 1 for x in texts])
    first = np.repeat(ids, counts)
    text, place, strings = repeated_parts(texts, length)
    if not len(text):
        return first
    known: dict[bytes, int] = {}
    which = np.array([known.setdefault(texts[t][p : p + n + length - 1], len(known))
                      for t, p, n in zip(text.tolist(), place.tolist(), strings.tolist())])
    parts = list(known)
    least = np.full(len(parts), np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids[text])
    group = np.empty(len(parts), dtype=np.int64)
    group[which] = groups[text]
    sizes = np.array([len(x) - length + 1 for x in parts])
    offsets = np.cumsum(sizes) - sizes
    owners = np.repeat(least, sizes)
    bounds = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))).tolist()
    together: list[int] = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 1:
            together.extend(range(a, b))
        if together and (len(together) >= SORTED_TOGETHER or b == len(parts)):
            chosen = np.array(together)
            owners[np.repeat(offsets[chosen], sizes[chosen]) + _places(sizes[chosen])] = first_owners([parts[k] for k in together], least[chosen], length)
            together = []
    step = _places(strings)
    first[np.repeat((np.cumsum(counts) - counts)[text] + place, strings) + step] = owners[np.repeat(offsets[which], strings) + step]
    return first


def _repeats(runs: DataFrame, length: int) -> DataFrame:
    """(row_key, start, marks): bit k is set if the string at start + k also starts in a smaller id.

    Rows come sorted by anchor and id, so the first row with certain bytes has their smallest id, and
    later rows with the same bytes add nothing to compare. What a batch leaves open, the different
    bytes under its last anchor, is carried to the next one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_anchor, carried = None, {}
        for batch in batches:
            if not len(batch):
                continue
            anchor, ids = batch.column("anchor").to_numpy(), batch.column("id").to_numpy()
            if last_anchor != anchor[0]:
                carried = {}
            known = {text: k for k, text in enumerate(carried)}
            least, anchors_of = list(carried.values()), [anchor[0]] * len(carried)
            which = np.empty(len(batch), dtype=np.int64)
            for row, text in enumerate(batch.column("strings").to_pylist()):
                k = which[row] = known.setdefault(text, len(known))
                if k == len(least):
                    least.append(ids[row])
                    anchors_of.append(anchor[row])
            texts, least, anchors_of = list(known), np.array(least), np.array(anchors_of)
            counts = np.array([len(x) - length + 1 for x in texts])
            first = smallest_owners(texts, least, anchors_of, length)
            row, place = np.repeat(np.arange(len(batch)), counts[which]), _places(counts[which])
            repeated = first[(np.cumsum(counts) - counts)[which][row] + place] < ids[row]
            if repeated.any():
                bits = np.zeros(len(batch), dtype=np.uint64)
                np.bitwise_or.at(bits, row[repeated], np.uint64(1) << place[repeated].astype(np.uint64))
                kept = pa.array(np.flatnonzero(bits))
                yield pa.RecordBatch.from_arrays([batch.column("row_key").take(kept), batch.column("start").take(kept),
                                                  pa.array(bits[bits > 0].view(np.int64))], names=["row_key", "start", "marks"])
            last_anchor = anchor[-1]
            carried = {texts[k]: least[k] for k in np.flatnonzero(anchors_of == last_anchor)}

    return (runs.repartition("anchor").sortWithinPartitions("anchor", "id")
            .mapInArrow(run, "row_key long, start int, marks long"))


def covered(starts: np.ndarray, marks: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that marked strings cover."""
    bits = (marks.view(np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    at, place = np.nonzero(bits)
    begins = np.unique(starts[at] + place)
    new = np.flatnonzero(np.concatenate(([True], begins[1:] > begins[:-1] + length)))
    return begins[new], np.append(begins[new[1:] - 1], begins[-1]) + length


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut out of each text every byte that lies in a ``length``-byte string which a smaller id also has.

    Texts are taken as UTF-8 and judged as they came in, not by what is left of others. Returns (id,
    n_bytes, n_removed, n_spans, kept), one row for each row of ``df``; ``kept`` holds the remaining
    bytes. A null text is empty. Rows without an id keep their text and take nothing from others;
    rows that repeat an id take nothing from each other.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                     F.xxhash64(id_col, F.coalesce(text_col, F.lit(""))).alias("row_key"))
    named = docs.where("id is not null")
    # later copies of whole texts need no search. Spark knows the size of the written tables when it joins them
    copies = staged(later_copies(named), "copies")
    searched = named.join(copies, "row_key", "left_anti")
    shared = staged(shared_anchors(searched, length), "anchors")
    marks = staged(_repeats(_runs(searched, length, shared), length).distinct().groupBy("row_key").agg(F.collect_list(F.struct("start", "marks")).alias("marks")), "marks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found, copy in zip(batch.column("text"), batch.column("marks"), batch.column("copy")):
                data = _bytes(text).tobytes()
                begins = ends = np.empty(0, np.int64)
                if copy.is_valid and len(data) >= length:
                    begins, ends = np.array([0]), np.array([len(data)])
                elif found.is_valid:
                    pairs = found.values
                    begins, ends = covered(pairs.field("start").to_numpy().astype(np.int64), pairs.field("marks").to_numpy(), length)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(data)]))
                out.append((len(data), len(data) - len(kept), len(begins), kept))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array([x[i] for x in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    known = docs.join(copies.withColumn("copy", F.lit(True)), "row_key", "left").join(marks, "row_key", "left")
    return known.select("id", "text", "marks", "copy").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
