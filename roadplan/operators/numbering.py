"""Skew-safe sequence numbers within groups.

`row_number() OVER (PARTITION BY key ...)` puts every row of a key into one
task; when one key holds a large share of a table (a hot id, thousands of
identical re-exported rows) that task becomes the whole job. Here all rows are
range-partitioned on (key, order, tiebreak), so the sampled boundaries split a
hot key over many tasks. Each task numbers its slice, and the counts of the
slices, one small row per partition and key, give where each slice starts.

The numbered slices are written once before they are read again: a second
evaluation would sample other boundaries, and slices and counts would differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplan.session import materialise


def _order(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list,
                         tie_col: str, out_col: str = "seq", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add `out_col` = 1..n within each group of `group_cols`, following
    `order_cols` (names sort ascending with nulls last, or Column sort orders).
    Rows with a null key form a group of their own.

    `tie_col` must be unique per row and stable under recomputation (e.g. a
    position taken right at the file scan); it only orders rows that are equal
    in every order column, which are interchangeable, and lets the range
    partitioner split even a group of identical rows across tasks. Columns in `drop`
    only serve the order and are not in the result."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in group_cols] + [_order(c) for c in order_cols] + [F.col(tie_col).asc()]
    ranged = materialise(
        df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        .withColumns({"__pid": F.spark_partition_id(), "__pos": F.monotonically_increasing_id()}).drop(*drop))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ranged.groupBy("__pid", *group_cols).agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__count"))
        .withColumn("__start", F.coalesce(F.sum("__count").over(before), F.lit(0)) - F.col("__first") + 1)
        .select(F.col("__pid").alias("__slice"), *[F.col(c).alias(f"__key_{c}") for c in group_cols], "__start")
    )
    same = F.col("__pid") == F.col("__slice")
    for c in group_cols:
        same &= F.col(c).eqNullSafe(F.col(f"__key_{c}"))
    return (
        ranged.join(slices, same)
        .withColumn(out_col, (F.col("__start") + F.col("__pos")).cast("int"))
        .drop("__pid", "__pos", "__slice", "__start", *[f"__key_{c}" for c in group_cols])
    )
