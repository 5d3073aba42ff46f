"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.staging import staged


def tempered_weights(df: DataFrame, source_col: str = "source", exponent: float = 0.5) -> DataFrame:
    """(source, weight): each source's share of rows raised to ``exponent``, which lifts small sources."""
    return df.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def repetition_rates(df: DataFrame, weights: DataFrame, source_col: str = "source", total: float | None = None) -> DataFrame:
    """(source, rate): how often a document of each source has to appear on average.

    With these rates the mix has about ``total`` rows (as many as ``df`` if not given), shared among
    sources by ``weights`` (source, weight). Weights need not add up to one. Sources without a
    weight, or with a weight that is null or not positive, have rate 0. A null source is a source.
    """
    rows = df.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    given = weights.select(F.col("source").alias("named"), "weight").where("weight > 0")
    found = rows.join(given, F.col("source").eqNullSafe(F.col("named")), "left").na.fill(0.0, ["weight"])
    sums = found.agg(F.sum("weight").alias("weights"), F.sum("rows").alias("all_rows"))
    target = F.col("all_rows") if total is None else F.lit(float(total))
    return found.join(F.broadcast(sums)).select(
        "source", F.when(F.col("weights") > 0, target * F.col("weight") / F.col("weights") / F.col("rows"))
        .otherwise(0.0).alias("rate"))


def _chances(rate: str) -> F.Column:
    """Chance of at most k repetitions for k = 0, 1, ... up to where it can't be told from 1."""
    last = F.ceil(F.col(rate) + 10 * F.sqrt(F.col(rate)) + 20).cast("int")
    first = F.struct((-F.col(rate)).alias("log"), F.exp(-F.col(rate)).alias("sum"), F.array(F.exp(-F.col(rate))).alias("all"))

    def step(so_far, k):
        log = so_far["log"] + F.log(F.col(rate) / k)
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(so_far["all"], F.array(total)).alias("all"))

    return F.when(F.col(rate) > 0, F.aggregate(F.sequence(F.lit(1), last), first, step, lambda x: x["all"]))


def poisson_mix(df: DataFrame, rates: DataFrame, source_col: str = "source", keys: list[str] | None = None,
                seed: int = 0, copy_col: str | None = "copy") -> DataFrame:
    """Repeat each row of ``df`` by a Poisson draw with its source's rate and put all copies in random order.

    The draw inverts the Poisson distribution at a hash of ``keys`` (all columns if not given) and
    ``seed``: the same input gives the same mix on any cluster, and rows with equal keys get equal
    counts. Returns the columns of ``df``, and the copy's number from 1 in ``copy_col`` if that is
    named (it replaces a column of that name). Rows go to partitions by a hash and are sorted by
    another one, so any partition is a random sample of the mix and no source is dealt to one task.
    """
    # columns go by their place, so that none clashes with those used here
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    columns = {c: n for c, n in names.items() if copy_col is None or c.lower() != copy_col.lower()}
    keys = keys or df.columns
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(names[k]) for k in keys]), 11) + 0.5) / F.lit(float(1 << 53))
    # the table of rates is written first: Spark then knows its size when it chooses how to join
    table = staged(rates.where("rate > 0").select("source", _chances("rate").alias("chances")), "rates")
    counted = (df.toDF(*names.values()).withColumn("unit", unit).join(table, F.col(names[source_col]).eqNullSafe(F.col("source")))
               .withColumn("count", F.size(F.filter("chances", lambda c: c <= F.col("unit"))))
               .where("count > 0"))
    copies = counted.select(*columns.values(), F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    place = [F.xxhash64(F.lit(seed + n), F.col("copy"), *[F.col(columns[k]) for k in keys if k in columns]) for n in (1, 2)]
    shuffled = copies.withColumns({"part": place[0], "order": place[1]}).repartition("part").sortWithinPartitions("order")
    return shuffled.select(*[F.col(n).alias(c) for c, n in columns.items()], *([F.col("copy").alias(copy_col)] if copy_col else []))
