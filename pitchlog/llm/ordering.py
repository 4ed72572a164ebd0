"""Places of rows in a sorted order, without gathering any group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitchlog.session import stored


def numbered(rows: DataFrame, by: Sequence[str | Column], within: str, place: str = "place") -> DataFrame:
    """Adds ``place``: each row's position from 0 among the rows with the same ``within``, sorted by ``by``.

    Rows are range-partitioned and sorted by ``within``, then ``by``, and written once. A place is
    then the row's position in its partition plus the counts of the partitions before, so only a count
    for each partition and group is summed in order. Equal rows are told apart by where they stand in
    the input, so any number of them spreads over partitions. ``rows`` is read twice, to find the
    ranges first: pass a stored table. ``within`` must not be null.
    """
    order = [F.col(within), *(F.col(c) if isinstance(c, str) else c for c in by)]
    spread = rows.withColumn("_row", F.monotonically_increasing_id())
    ordered = spread.repartitionByRange(*order, F.col("_row")).sortWithinPartitions(*order, F.col("_row"))
    table = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("_row", 33)
    earlier = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        table.groupBy(within, part.alias("_part"))
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
        .select(within, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    placed = table.withColumn("_part", part).join(shifts, [within, "_part"])
    return placed.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(place))
