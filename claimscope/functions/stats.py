"""Exact percentiles without buffering every observation of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.frames import null_safe_join
from claimscope.session import checkpoint_root


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks
    (position ``q * (n - 1)``, ascending, from 0) per group.

    Observations are first counted per distinct value (a partial aggregate
    before the shuffle). The counts are then sorted by range over all tasks, and a
    running sum in each range starts at the total of the ranges before it, of
    which there is one small row per group and range. So no task ever holds all values of a
    large group. NULL values are ignored; a group with none has no row.
    """
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    freq = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    parts = freq.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    totals = (parts.groupBy(*keys, "_part").agg(F.sum("_c").alias("_t"))
              .select(*keys, "_part", F.sum("_t").over(group).alias("_n"),
                      (F.sum("_t").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_t")).alias("_before")))
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = null_safe_join(parts.withColumn("_own", F.sum("_c").over(within)), totals, [*keys, "_part"]).withColumn("_cum", F.col("_before") + F.col("_own"))
    aggs = [F.max("_n").alias("_n")]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        aggs.append(F.min(F.when(F.col("_cum") > F.floor(pos), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.min(F.when(F.col("_cum") > F.ceil(pos), F.col(value))).alias(f"_hi_{name}"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append((lo + (hi - lo) * frac).cast("double").alias(name))
    return picked.select(*keys, *out)
