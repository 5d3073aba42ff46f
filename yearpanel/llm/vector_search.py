"""Exact search for the vectors with the highest inner products, with pruning by blocks.

Vectors are cut into segments of rows, and segments into blocks. The largest and smallest values
of a block bound every score in it, so a query visits blocks from the highest bound down and stops
when the next bound can't reach the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.staging import staged

#: Vectors of a segment, of a block in it, and of a group of queries.
SEGMENT, BLOCK, QUERIES = 8192, 256, 1024
#: Score of an empty place. Its negation is valid, unlike that of the smallest 64-bit integer.
NO_SCORE = -np.iinfo(np.int64).max


def quantize(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(row, id, dims, vector): each component as floor(scale * x). Unusable vectors are left out:
    null, empty, or holding a null or non-finite component. ``row`` tells apart rows that share an id."""
    usable = F.col("given").isNotNull() & (F.size("given") > 0) & F.forall(
        "given", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("given")).where(usable)
            .select(F.monotonically_increasing_id().alias("row"), "id", F.size("given").alias("dims"),
                    F.transform("given", lambda x: F.floor(x * scale)).alias("vector")))


def _packed(vectors: DataFrame, prefix: str, size: int) -> DataFrame:
    """One row for up to ``size`` vectors of equal length: their row numbers, ids and values as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("dims").to_numpy()
            out = []
            for dims in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dims))
                values = part.column("vector").flatten().to_numpy().reshape(-1, dims)
                rows, ids = part.column("row").to_numpy(), part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                out += [(int(dims), rows[i : i + size].tobytes(), ids[i : i + size].tobytes(), values[i : i + size].tobytes())
                        for i in range(0, len(rows), size)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=pa.schema(list(zip(names, kinds))))

    names = [f"{prefix}_{x}" for x in ("dims", "rows", "ids", "values")]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return vectors.mapInArrow(run, f"{names[0]} int, {names[1]} binary, {names[2]} binary, {names[3]} binary")


def _better(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k best entries of each row: by score, then by smaller id."""
    return np.lexsort((rows, ids, -scores), axis=1)[:, :k]


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the rows of both; those of Python's integers are held to the range above ``NO_SCORE``."""
    products = left @ right.T
    return np.clip(products, NO_SCORE + 1, -NO_SCORE).astype(np.int64) if products.dtype == object else products


def best_of_segment(queries: np.ndarray, own: np.ndarray, values: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores, ids and filled places of each query's k best vectors in a segment, leaving out its own row."""
    largest = [max(int(x.max()), -int(x.min()), 1) for x in (queries, values)]
    reach = largest[0] * largest[1] * queries.shape[1]
    kind = np.float64 if reach < 1 << 52 else np.int64 if reach < 1 << 62 else object  # each exact in its range
    queries, values = queries.astype(kind), values.astype(kind)
    starts = np.arange(0, len(values), BLOCK)
    bounds = _products(np.concatenate((np.maximum(queries, 0), np.minimum(queries, 0)), axis=1),
                       np.concatenate((np.maximum.reduceat(values, starts), np.minimum.reduceat(values, starts)), axis=1))
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = -np.inf if kind is np.float64 else NO_SCORE
    top = np.full((len(queries), k), none, dtype=bounds.dtype)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    top_rows = np.full((len(queries), k), -1)
    for turn in range(len(starts)):
        block = order[:, turn]
        open_ = bounds[np.arange(len(queries)), block] >= top[:, -1]
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            q = np.flatnonzero(open_ & (block == b))
            at = slice(starts[b], starts[b] + BLOCK)
            scores = _products(queries[q], values[at])
            scores[own[q][:, None] == rows[at][None, :]] = none
            scores = np.concatenate((top[q], scores), axis=1)
            both_ids = np.concatenate((top_ids[q], np.broadcast_to(ids[at], (len(q), len(ids[at])))), axis=1)
            both_rows = np.concatenate((top_rows[q], np.broadcast_to(rows[at], (len(q), len(rows[at])))), axis=1)
            keep = _better(scores, both_ids, both_rows, k)
            top[q], top_ids[q], top_rows[q] = (np.take_along_axis(x, keep, axis=1) for x in (scores, both_ids, both_rows))
    return top, top_ids, top != none


def search(df: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
           scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner products for each row of ``df`` that meets ``is_query``.

    Returns (query_id, rank, vec_id, score), ranks from 1, ties to the smaller id; fewer rows if the
    table has fewer. A query never finds its own row, but may find another row with its id. Vectors
    are compared as integers, floor(scale * x), and only with vectors of equal length; unusable ones
    and rows without an id take no part. Components and scores beyond the range of a long count as
    its ends. ``is_query`` is a condition on the column ``id``.

    Groups of queries meet segments of vectors, so that what a task holds is bounded; each returns k
    rows per query at most.
    """
    vectors = staged(quantize(df.where(F.col(id_col).isNotNull()), id_col, vector_col, scale), "vectors")
    queries = _packed(vectors.where(is_query), "query", QUERIES)
    segments = _packed(vectors, "segment", SEGMENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                view = {c: np.frombuffer(v, dtype=np.int64) for c, v in x.items() if isinstance(v, bytes)}
                top, ids, filled = best_of_segment(
                    view["query_values"].reshape(-1, x["query_dims"]), view["query_rows"],
                    view["segment_values"].reshape(-1, x["query_dims"]), view["segment_ids"], view["segment_rows"], k)
                at = np.nonzero(filled)
                yield pa.RecordBatch.from_arrays([
                    pa.array(view["query_rows"][at[0]]), pa.array(view["query_ids"][at[0]]), pa.array(ids[at]),
                    pa.array(top[at].astype(np.int64))], names=["row", "query_id", "vec_id", "score"])

    met = queries.join(segments, F.col("query_dims") == F.col("segment_dims")).repartition(F.xxhash64("query_rows", "segment_rows"))
    found = met.mapInArrow(run, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
