"""Exact medians and running sums that never put a whole group in one task.

Both helpers split a group into ordered buckets, work inside each bucket, and
carry a small per-bucket summary across buckets. The per-group summaries have
one row per bucket, so a hot group (one worker holding a third of all tasks,
say) is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per doubling of |value| in microseconds: a bucket spans about 1%.
_BINS_PER_OCTAVE = 64


def _value_bin(v: Column) -> Column:
    """A bucket number that increases with ``v`` (seconds)."""
    mag = F.log2(F.lit(1.0) + F.abs(v) * F.lit(1e6)) * F.lit(_BINS_PER_OCTAVE)
    return (F.signum(v) * F.floor(mag)).cast("long")


def median_stats(
    df: DataFrame, keys: Sequence[str], value: str, count: str = "n", mean: str = "mean", median: str = "median"
) -> DataFrame:
    """Per group of ``keys``: count, mean, exact median, ``min`` and ``max`` of non-null ``value``.

    The median is the mean of the two middle values when the count is even.

    1. Count values per (group, bucket, value), so repeated values collapse.
    2. Per group, cumulative counts over its buckets (one row per bucket)
       give the count, the sum and the buckets holding ranks (n+1)//2 and
       n//2+1.
    3. Only those buckets are ranked value by value to pick the two values.

    All three statistics come from the table of step 1, so the input is
    computed once.
    """
    keys = list(keys)
    vals = (
        df.filter(F.col(value).isNotNull())
        .select(*keys, F.col(value).alias("_v"))
        .withColumn("_bin", _value_bin(F.col("_v")))
        .groupBy(*keys, "_bin", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    per_bin = vals.groupBy(*keys, "_bin").agg(
        F.sum("_c").alias("_bc"),
        F.sum(F.col("_v") * F.col("_c")).alias("_bs"),
        F.min("_v").alias("_bmin"),
        F.max("_v").alias("_bmax"),
    )
    wg = Window.partitionBy(*keys)
    wb = wg.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = per_bin.withColumns(
        {
            "_hi": F.sum("_bc").over(wb),
            "_n": F.sum("_bc").over(wg),
            "_tot": F.sum("_bs").over(wg),
            "_min": F.min("_bmin").over(wg),
            "_max": F.max("_bmax").over(wg),
        }
    ).withColumns(
        {"_lo": F.col("_hi") - F.col("_bc"), "_k1": F.floor((F.col("_n") + 1) / 2), "_k2": F.floor(F.col("_n") / 2) + 1}
    )
    target = bins.filter(
        ((F.col("_k1") > F.col("_lo")) & (F.col("_k1") <= F.col("_hi")))
        | ((F.col("_k2") > F.col("_lo")) & (F.col("_k2") <= F.col("_hi")))
    ).select(*keys, "_bin", "_lo", "_k1", "_k2", "_n", "_tot", "_min", "_max")
    wv = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        vals.join(target, [*keys, "_bin"])
        .withColumn("_r_hi", F.col("_lo") + F.sum("_c").over(wv))
        .withColumn("_r_lo", F.col("_r_hi") - F.col("_c"))
    )
    hit1 = (F.col("_k1") > F.col("_r_lo")) & (F.col("_k1") <= F.col("_r_hi"))
    hit2 = (F.col("_k2") > F.col("_r_lo")) & (F.col("_k2") <= F.col("_r_hi"))
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(hit1, F.col("_v"))).alias("_m1"),
        F.max(F.when(hit2, F.col("_v"))).alias("_m2"),
        F.max("_n").alias("_n"),
        F.max("_tot").alias("_tot"),
        F.max("_min").alias("_min"),
        F.max("_max").alias("_max"),
    )
    return picked.select(
        *keys,
        F.col("_n").cast("long").alias(count),
        (F.col("_tot") / F.col("_n")).alias(mean),
        ((F.col("_m1") + F.col("_m2")) / F.lit(2.0)).alias(median),
        F.col("_min").alias("min"),
        F.col("_max").alias("max"),
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group of ``keys``: the exact median of non-null ``value``."""
    return median_stats(df, keys, value, median=name).select(*keys, name)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    name: str = "running",
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over this row and all rows before it in ``order``.

    ``bucket`` must not decrease along ``order`` within a group (a time bucket
    of the leading order column, for instance). Each bucket is summed on its
    own; a per-group window over bucket totals (one row per bucket) supplies
    the offset carried in from earlier buckets.
    """
    keys = list(keys)
    d = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = d.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0))).drop("_bt")
    return (
        d.withColumn("_local", F.sum(value).over(local))
        .join(offsets, [*keys, "_bucket"])
        .withColumn(name, F.col("_off") + F.col("_local"))
        .drop("_bucket", "_local", "_off")
    )
