"""Distributed aggregates that stay exact on skewed groups.

``percentiles_from_histogram`` computes exact linearly interpolated percentiles
without ever holding a group's values in one task: rows are first collapsed to
``(group, value) -> weight`` (a map-side combined aggregate whose size is the
number of distinct values per group, not the number of rows), then a cumulative
sum over each group's sorted distinct values locates the order statistics.  A
group that holds a third of all rows costs no more memory than its distinct
values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salecast.session import work_root


def interpolate(lo: Column, hi: Column, position: Column) -> Column:
    """Linear interpolation ``lo + (position - floor(position)) * (hi - lo)``."""
    frac = position - F.floor(position)
    return F.when(hi == lo, lo).otherwise(lo + frac * (hi - lo))


def percentiles_from_histogram(hist: DataFrame, keys: Sequence[str], value: str,
                               weight: str, quantiles: dict[str, float],
                               extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact percentiles per group from a weighted histogram.

    ``hist`` has one row per (keys, value) with a positive ``weight`` (the number
    of input rows holding that value).  For each name -> q in ``quantiles`` the
    result column is the q-quantile by linear interpolation at position
    q * (n - 1) of the ascending values, positions from 0, as NumPy's default and
    SQL ``percentile_cont`` define it.  ``extra_aggs`` are further aggregate
    expressions over ``hist`` evaluated in the same pass.
    """
    keys = list(keys)
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                  Window.currentRow)
    h = (hist
         .withColumn("_upto", F.sum(weight).over(running))
         .withColumn("_n", F.sum(weight).over(by_group)))
    before = F.col("_upto") - F.col(weight)
    aggs = list(extra_aggs)
    picks = {}
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo_k, hi_k = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((before <= lo_k) & (lo_k < F.col("_upto")),
                                 F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((before <= hi_k) & (hi_k < F.col("_upto")),
                                 F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.max(pos).alias(f"_pos_{name}"))
        picks[name] = (f"_lo_{name}", f"_hi_{name}", f"_pos_{name}")
    out = h.groupBy(*keys).agg(*aggs)
    cols = [c for c in out.columns if not c.startswith(("_lo_", "_hi_", "_pos_"))]
    return out.select(*cols, *[
        interpolate(F.col(lo), F.col(hi), F.col(pos)).alias(name)
        for name, (lo, hi, pos) in picks.items()])


def mode_by_group(df: DataFrame, keys: Sequence[str], value: str,
                  mode_name: str = "mode", rows_name: str = "mode_rows") -> DataFrame:
    """Most frequent non-null ``value`` per group, lowest value on ties.

    Two map-side combined aggregates: (keys, value) -> rows, then per group the
    value with the most rows.  No group's rows are ever gathered in one place.
    """
    keys = list(keys)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows")))
    best = F.max_by(F.col(value), F.struct(F.col("_rows"), -F.col(value)))
    return counted.groupBy(*keys).agg(best.alias(mode_name),
                                      F.max("_rows").alias(rows_name))


def global_percentiles(hist: DataFrame, value: str, weight: str,
                       quantiles: dict[str, float], partitions: int | None = None) -> dict:
    """Exact percentiles of a whole column from its (value -> weight) histogram.

    Linear interpolation at position q * (n - 1), as
    :func:`percentiles_from_histogram`, without sending all values to one task:
    the histogram is range-partitioned on the value and checkpointed (so its
    partitioning cannot change between passes), the per-partition weight totals
    (one number per partition) give each partition's rank offset, and a running
    sum inside each partition finds the rows holding the needed ranks.  Only
    those rows, at most two per quantile, reach the driver.
    """
    spark = hist.sparkSession
    work_root(spark)  # names the checkpoint folder
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (hist.where(F.col(weight) > 0).repartitionByRange(parts, value)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    totals = sorted((r[0], r[1]) for r in
                    ranged.groupBy("_pid").agg(F.sum(weight)).collect())
    n = sum(t for _, t in totals)
    if n == 0:
        return {name: None for name in quantiles}
    offsets, acc = {}, 0
    for pid, total in totals:
        offsets[pid] = acc
        acc += total
    before_part = spark.createDataFrame(list(offsets.items()), "_pid int, _before long")
    running = Window.partitionBy("_pid").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    located = (ranged.join(F.broadcast(before_part), "_pid")
               .withColumn("_upto", F.sum(weight).over(running) + F.col("_before")))
    positions = {name: q * (n - 1) for name, q in quantiles.items()}
    ranks = sorted({k for p in positions.values() for k in (math.floor(p), math.ceil(p))})
    before = F.col("_upto") - F.col(weight)
    hit = F.lit(False)
    for k in ranks:
        hit = hit | ((before <= k) & (F.col("_upto") > k))
    rows = located.where(hit).select(value, "_upto", weight).collect()

    def at(k):
        for r in rows:
            if r["_upto"] - r[weight] <= k < r["_upto"]:
                return r[value]
        raise ValueError(f"rank {k} not found")

    out = {}
    for name, pos in positions.items():
        lo, hi = at(math.floor(pos)), at(math.ceil(pos))
        out[name] = lo if hi == lo else lo + (pos - math.floor(pos)) * (hi - lo)
    return out
