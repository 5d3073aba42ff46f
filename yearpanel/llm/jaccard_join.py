"""Similarity join of documents on word shingles, by partition signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Sets of
similar size that are similar enough differ in at most k shingles. The domain of shingle hashes is
cut into more than k / 2 parts of three ranges each, so at least one part has at most one
difference. Each subset of two ranges of a part gives a signature, a hash of the shingles in it, and
the subset without that difference is the same in both sets. In short sets every shingle is a range
of its own. Sets that share a signature are candidates, which are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.components import connected_components
from yearpanel.llm.staging import staged
from yearpanel.llm.words import mix, shingle_set

#: Signature rows that a task hands over at a time.
ROWS_PER_BATCH = 400_000
#: Shingles of a group that one task compares at a time (8 bytes each); larger groups are cut into blocks.
SHINGLES_PER_BLOCK = 1 << 21
#: Words of 64 bits in the filter that tells which sets have candidates; the size is the same for any corpus.
FILTER_WORDS = 1 << 17


@dataclass(frozen=True)
class Signatures:
    """Signatures of shingle sets for one similarity threshold.

    Sizes fall into levels. A set signs at its own level, and also at the next one if a partner may
    lie there. ``per_part`` is how many shingles of the level's largest set fall into a part, where
    that makes ``least_parts`` or more. The lowest level holds the short sets, of which a partner
    lacks one shingle at most.
    """

    threshold: Fraction
    growth: float = 1.7
    per_part: float = 9.0
    least_parts: int = 6
    limits: list[int] = field(init=False, compare=False)

    def __post_init__(self):
        limits = [1, next(n for n in range(2, 17) if n == 16 or self.lacking(n) > 1)]
        while limits[-1] < 1 << 40:
            # a partner is at most size / threshold, which must not lie beyond the next level
            limits.append(max(int(limits[-1] * self.growth), int(limits[-1] / self.threshold)) + 1)
        object.__setattr__(self, "limits", limits)

    def lacking(self, size: int) -> int:
        """Most shingles of a set of this size that a linked set may lack."""
        return int(size * (1 - self.threshold))

    def differences(self, a: int, b: int) -> int:
        """Most shingles that are in only one of two linked sets of sizes ``a`` and ``b``."""
        return int((a + b) * (1 - self.threshold) / (1 + self.threshold))

    def of(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """For each level: signatures, the level, and how many of them a partner may lack.

        A linked pair shares at least ``spare`` + 1 signatures of the level, by either set's count.
        """
        size = len(shingles)
        largest = int(size / self.threshold)
        own = int(np.searchsorted(self.limits, size, "right")) - 1
        for level in (own, own + 1):
            if level > own and largest < self.limits[level]:
                return
            if level == 0:
                yield self._without_one(shingles), level, 0
            else:
                top = self.limits[level + 1] - 1
                parts = max(self.least_parts, -int(-top // self.per_part), self.differences(top, top) // 2 + 1)
                signed, spare = pairs_of_ranges(shingles, parts, level, self.differences(size, min(largest, top)))
                yield signed, level, spare

    def _without_one(self, shingles: np.ndarray) -> np.ndarray:
        """Signatures of a short set and, if a linked set may lack a shingle, of the set without each one."""
        hashes = mix(shingles)
        left_out = hashes if self.lacking(len(shingles)) else hashes[:0]
        return mix(np.add.reduce(hashes) - np.concatenate((np.zeros(1, dtype=np.uint64), left_out)))


def pairs_of_ranges(shingles: np.ndarray, parts: int, level: int, differences: int) -> tuple[np.ndarray, int]:
    """Signatures of each two of the three ranges of every part, and how many of them a partner may lack.

    One difference spoils two signatures of its part, a second one the last. Subsets without
    shingles are alike in many sets, so they are signed only where the others may not suffice.
    """
    at = ((shingles >> np.uint64(32)) * np.uint64(3 * parts)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    sums = np.zeros(3 * parts, dtype=np.uint64)
    sums[at[first]] = np.add.reduceat(mix(shingles), first)
    thirds = sums.reshape(-1, 3)
    subsets = (thirds.sum(axis=1, keepdims=True) - thirds).ravel()
    signed = mix(subsets + mix(np.arange(3 * parts, dtype=np.uint64) + np.uint64(level << 40)))
    filled = subsets != 0
    spare = 3 * parts - 2 * min(differences, parts) - max(differences - parts, 0) - int((~filled).sum()) - 1
    return (signed[filled], spare) if spare >= 0 else (signed, 0)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets have equal names."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5DEECE66D)), keepdims=True) + np.uint64(len(shingles)))
               .view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[object, np.ndarray]]:
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            yield key.as_py(), shingle_set(text.as_py(), width)


def _new(seen: set[int], node: int) -> bool:
    """Whether a task meets a set for the first time; it forgets now and then to bound its memory."""
    if node in seen:
        return False
    if len(seen) >= 1_000_000:
        seen.clear()
    seen.add(node)
    return True


def shingle_counts(df: DataFrame, width: int) -> DataFrame:
    """(id, row_key, node, n_shingles) of each row of (id, text, row_key); node names the set, null if it is empty."""
    def run(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64())], names=["id", "row_key", "node", "n_shingles"])

    kind = df.schema[0].dataType.simpleString()
    return df.mapInArrow(run, f"id {kind}, row_key long, node long, n_shingles long")


def signature_rows(df: DataFrame, width: int, signatures: Signatures) -> DataFrame:
    """(signature, node, facts) of each distinct set; facts packs the level and the spare signatures."""
    def run(batches):
        seen: set[int] = set()
        held, rows = [], 0
        for _, shingles in _sets(batches, width):
            if not len(shingles) or not _new(seen, node := set_key(shingles)):
                continue
            for signed, level, spare in signatures.of(shingles):
                held.append((signed, node, level << 40 | spare))
                rows += len(signed)
            if rows >= ROWS_PER_BATCH:
                yield pack(held)
                held, rows = [], 0
        if held:
            yield pack(held)

    def pack(held):
        counts = [len(s) for s, _, _ in held]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([s for s, _, _ in held]).view(np.int64)),
            pa.array(np.repeat(np.array([n for _, n, _ in held], dtype=np.int64), counts)),
            pa.array(np.repeat(np.array([f for _, _, f in held], dtype=np.int64), counts))],
            names=["signature", "node", "facts"])

    return df.mapInArrow(run, "signature long, node long, facts long")


def candidate_groups(signed: DataFrame) -> DataFrame:
    """(center, node): sets that may link share a center.

    A linked pair shares more than ``spare`` signatures, so each set can leave out that many of its
    own. It leaves out the most frequent ones, which long passages common to many documents cause.
    """
    same = Window.partitionBy("signature")
    met = (signed.withColumns({"center": F.min("node").over(same), "last": F.max("node").over(same),
                               "sets": F.count(F.lit(1)).over(same)})
           .where("center != last").drop("last").distinct())
    by_rank = Window.partitionBy("node", "facts").orderBy(F.desc("sets"), "signature")
    return (met.withColumn("place", F.row_number().over(by_rank))
            .where(F.col("place") > F.col("facts").bitwiseAND((1 << 40) - 1)).select("center", "node").distinct())


def _bit(column: str) -> tuple[F.Column, F.Column]:
    """The filter's word and bit for a node."""
    return (F.pmod(F.col(column), F.lit(FILTER_WORDS)),
            F.expr(f"shiftleft(1L, cast(pmod(shiftright({column}, 40), 64) as int))"))


def sets_of(df: DataFrame, width: int, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the sets in ``nodes``, and perhaps a few more; shingles is packed binary.

    A filter of fixed size, small enough to broadcast for any corpus, keeps most other sets from
    being moved.
    """
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            found = [(set_key(s), s.tobytes()) for t in batch.column(1) if len(s := shingle_set(t.as_py(), width))]
            found = [x for x in found if _new(seen, x[0])]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([s for _, s in found], pa.binary())], names=["node", "shingles"])

    word, bit = _bit("node")
    kept = nodes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (df.mapInArrow(run, "node long, shingles binary").withColumns({"word": word, "bit": bit})
            .join(F.broadcast(kept), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
            .select("node", "shingles").dropDuplicates(["node"]))


def linked_within(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """(a, b) links that connect all linked sets among the members (center, node, shingles) of each center.

    A large group is cut into blocks, and each pair of blocks is one task's work. Of the links in a
    task only those that join two parts are returned: fewer links than members.
    """
    over, under = threshold.numerator, threshold.denominator

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        order = np.lexsort((nodes, sizes))
        nodes, sizes, sets = nodes[order], sizes[order], [sets[i] for i in order]
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        marked = np.zeros(codes.max() + 1, dtype=np.uint8)
        part = np.arange(len(sets))
        links = []
        for i in range(len(sets) - 1):
            end = int(np.searchsorted(sizes, sizes[i] * under // over, "right"))
            if end <= i + 1 or (part[i + 1 : end] == part[i]).all():
                continue
            own = codes[starts[i] : starts[i + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1],
                                     dtype=np.int64)
            marked[own] = 0
            union = sizes[i] + sizes[i + 1 : end] - common
            for j in np.flatnonzero(under * common >= over * union) + i + 1:
                if part[i] != part[j]:
                    part[part == part[j]] = part[i]
                    links.append((nodes[i], nodes[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    total = groups.groupBy("center").agg((F.sum(F.length("shingles")) / 8 / SHINGLES_PER_BLOCK).alias("load"))
    blocks = F.ceil("load").cast("int")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (groups.join(total.select("center", blocks.alias("blocks")), "center").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("center", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                     "node", "shingles"))
    return dealt.groupBy("center", "low", "high").applyInArrow(compare, "a long, b long")


def row_key(id_col: str, text_col: str) -> F.Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(id_col, F.coalesce(text_col, F.lit("")))


def ngram_jaccard_join(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents that are linked by similar word shingles, directly or through others.

    Returns one row for each row of ``df``: the id, ``n_shingles`` (size of its set of ``width``-word
    shingles, A-Z taken as a-z), ``component_id``, the smallest id in its group, ``row_key`` (see
    there) and ``stays``, true for one document of each group. A text with fewer words counts as one
    shingle. An empty or null text has no shingles, links with nothing and keeps its own id. Rows that
    repeat an id are grouped by their own texts; null ids stay in the result but never name a group
    unless it has no other id. Other columns are ignored. Sets and shingles are compared by 64-bit
    fingerprints.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row_key"))
    groups = staged(candidate_groups(signature_rows(docs, width, Signatures(threshold))), "candidates")
    members = groups.join(sets_of(docs, width, groups), "node")
    roots = connected_components(linked_within(members, threshold))
    counts = staged(shingle_counts(docs, width), "shingle-counts")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key"))
    classes = (counts.where("node is not null").groupBy("node").agg(first.alias("first"))
               .join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")))
    named = classes.groupBy("root").agg(F.min("first").alias("first"))
    labels = classes.select("node", "root").join(named, "root").select("node", "first")
    return counts.join(labels, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"), "row_key",
        (F.col("node").isNull() | (F.col("row_key") == F.col("first.row_key"))).alias("stays"))


def drop_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                 threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """``df`` with one document of each group of ``ngram_jaccard_join``: the one with the smallest id.

    Documents without words all stay, but rows that repeat both id and text stay once.
    """
    staying = ngram_jaccard_join(df, id_col, text_col, width, threshold).where("stays").select("row_key").distinct()
    # columns go by their place, so that none clashes with the key
    names = [f"c{i}" for i in range(len(df.columns))]
    key = row_key(*(names[df.columns.index(c)] for c in (id_col, text_col)))
    kept = df.toDF(*names).withColumn("row_key", key).join(staying, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.select(*[F.col(n).alias(c) for n, c in zip(names, df.columns)])
