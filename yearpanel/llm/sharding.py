"""Place rows on shards through a lookup table that shards fill by turns."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, so that every stride visits all slots. It bounds what is broadcast.
SLOTS = 65_537


def _draw(shard: str, purpose: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{purpose}:{shard}".encode(), digest_size=8).digest(), "big")


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.

    Every shard has its own order of preference, a permutation of all slots given by a start and a
    stride. Shards take turns, each claiming its most preferred free slot, until none is left. Their
    shares differ by one slot at most, and adding or removing a shard moves few slots besides its own.
    The table does not depend on the order in which the shards are named.
    """
    names = sorted(set(shards))
    if not names or len(names) > slots:
        raise ValueError(f"between 1 and {slots} shards are needed, not {len(names)}")
    at = [_draw(s, "start") % slots for s in names]
    stride = [_draw(s, "stride") % (slots - 1) + 1 for s in names]
    table: list[str | None] = [None] * slots
    free = slots
    while True:
        for i, name in enumerate(names):
            while table[at[i]] is not None:
                at[i] = (at[i] + stride[i]) % slots
            table[at[i]] = name
            free -= 1
            if not free:
                return table


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to each row, by a hash of ``keys``.

    The table has ``slots`` rows whatever the data, so it is broadcast and rows stay where they are.
    Rows with equal keys share a shard; nulls in the keys are hashed like values. A column of ``df``
    that is already named slot or shard is replaced.
    """
    table = df.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    slot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(slots)).cast("int")
    placed = df.select(slot.alias("slot"), *[F.col(c) for c in df.columns if c.lower() not in ("slot", "shard")])
    return placed.join(F.broadcast(table), "slot").select(*placed.columns[1:], "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows from ``assign_shards`` as one folder per shard, each written by several tasks if large."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
