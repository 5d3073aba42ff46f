"""Cluster vectors around centroids, exactly, with dictionaries of their parts.

Vectors of whole numbers are kept in segments. A segment lists the distinct pairs of values that each
two neighbouring dimensions take and holds its vectors as places in these lists. In a round, the
distance from a pair to a centroid is computed once for each distinct pair, and the distances of a
vector's pairs add up to its own. No precision is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.staging import staged
from yearpanel.llm.vector_search import quantize

#: Vectors of a segment.
SEGMENT = 65536
#: Components beyond this count as this, so that distances fit into 64 bits.
REACH = 1 << 27
LARGEST = (1 << 63) - 1


def dictionary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of all dimension blocks one after another, their number per block, and each vector's places in them."""
    pairs, sizes, codes = [], [], []
    for block in np.split(values, values.shape[1] // 2, axis=1):
        packed, places = np.unique(block[:, 0] * (4 * REACH) + block[:, 1] + REACH, return_inverse=True)
        pairs.append(np.stack((packed // (4 * REACH), packed % (4 * REACH) - REACH), axis=1))
        sizes.append(len(packed))
        codes.append(places.astype(np.int32))
    return np.concatenate(pairs), np.array(sizes, dtype=np.int32), np.stack(codes)


def nearest(centroids: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    total = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64)
    for block, (known, places) in enumerate(zip(np.split(pairs, np.cumsum(sizes)[:-1]), codes)):
        apart = known[:, None, :] - centroids[None, :, 2 * block : 2 * block + 2]
        total += (apart * apart).sum(axis=2)[places]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(best)), best]


def member_sums(best: np.ndarray, k: int, pairs: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each centroid the sum of its vectors by dimension, from how often its vectors use each pair."""
    sums = []
    for known, places in zip(np.split(pairs, np.cumsum(sizes)[:-1]), codes):
        used = np.bincount(best * len(known) + places, minlength=k * len(known)).reshape(k, len(known))
        sums.append(used @ known)
    return np.concatenate(sums, axis=1)


def _segments(vectors: DataFrame, dims: int) -> DataFrame:
    """(ids, pairs, sizes, codes): up to ``SEGMENT`` vectors of a partition, encoded."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("pairs", pa.binary()), ("sizes", pa.binary()), ("codes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            values = np.concatenate([b.column("vector").flatten().to_numpy().reshape(-1, dims) for b in held])
            if dims % 2:
                values = np.pad(values, ((0, 0), (0, 1)))
            ids = [i for b in held for i in b.column("id").to_pylist()]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(
                (ids, *(part.tobytes() for part in dictionary(values))), schema)], schema=schema)

        held, size = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, SEGMENT - size)
                batch = batch.slice(len(part))
                held.append(part)
                size += len(part)
                if size == SEGMENT:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return vectors.select("id", "vector").mapInArrow(run, "ids array<long>, pairs binary, sizes binary, codes binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, pairs, sizes, codes in zip(*(column.to_pylist() for column in batch.columns)):
            yield (ids, np.frombuffer(pairs, dtype=np.int64).reshape(-1, 2), np.frombuffer(sizes, dtype=np.int32),
                   np.frombuffer(codes, dtype=np.int32).reshape(-1, len(ids)))


def _next_centroids(segments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to floor(sum / count) of its vectors; those without vectors stay.

    Segments send one row for each centroid and dimension, and Spark adds them up, so the driver
    receives as many numbers as the centroids have.
    """
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, *encoded in _unpacked(batches):
            best, _ = nearest(centroids, *encoded)
            sums = np.column_stack((member_sums(best, k, *encoded), np.bincount(best, minlength=k)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(k), dims + 1)), pa.array(np.tile(np.arange(dims + 1), k)), pa.array(sums.ravel())],
                names=["cluster", "place", "total"])

    added = segments.mapInArrow(run, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    sums = np.zeros((k, dims + 1), dtype=np.int64)
    for r in added.collect():
        sums[r["cluster"], r["place"]] = r["total"]
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def cluster(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, k: int = 16, rounds: int = 3,
            scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each vector of ``dims`` components to one of ``k`` centroids after ``rounds`` moves of these.

    Vectors are compared as whole numbers, floor(scale * x); components beyond ``REACH`` count as it.
    Vectors of another length, and those with null or non-finite components, are left out. The first
    centroids are the vectors whose seed and id have the smallest SHA-256; there are fewer if the
    table has fewer vectors. Rows without an id are assigned but never start a centroid unless all do. Repeated rows count each.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all vectors, at most the largest long) and centroid_sha256 (of the
    centroid's components joined by commas).
    """
    held = F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(REACH)), F.lit(-REACH)).cast("long"))
    vectors = quantize(df, id_col, vector_col, scale).where(F.col("dims") == dims).select(F.col("id").cast("long").alias("id"), held.alias("vector"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = vectors.orderBy(hashed.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r["vector"] for r in starts], dtype=np.int64).reshape(-1, dims)
    if dims % 2:
        centroids = np.pad(centroids, ((0, 0), (0, 1)))
    segments = staged(_segments(vectors, dims), "segments")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(segments, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, *encoded in _unpacked(batches):
            best, distance = nearest(centroids, *encoded)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = staged(segments.mapInArrow(run, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")).collect()}
    overall = min(sum(inertia.values()), LARGEST)
    about = [(c, min(total, LARGEST), overall, hashlib.sha256(",".join(map(str, centroids[c, :dims].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    # one row for each centroid
    described = df.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
