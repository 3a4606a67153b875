"""Exact and approximate quantiles of a numeric column.

Exact quantiles use a distributed selection instead of collecting all values
in one task: the column is range-partitioned and sorted, per-partition counts
(one small row per partition) locate the partition holding each wanted order
statistic, and only those few rows are fetched."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplan.session import checkpoint_dir


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> dict[float, float | None]:
    """Quantiles with linear interpolation between order statistics
    (position p*(n-1), 0-based), like SQL percentile_cont. Nulls are ignored;
    all results are None when there are no values."""
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return {p: None for p in probs}
    wanted: dict[float, tuple[int, int, float]] = {}
    ranks: set[int] = set()
    for p in probs:
        pos = p * (n - 1)
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        wanted[p] = (lo, hi, pos - lo)
        ranks.update((lo, hi))
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    checkpoint_dir(df.sparkSession)
    # Materialised once so both lookups below see the same partition layout.
    ranged = (
        vals.repartitionByRange(n_parts, "v").sortWithinPartitions("v")
        .withColumn("pid", F.spark_partition_id())
        .withColumn("pos", F.monotonically_increasing_id())
    ).checkpoint()
    parts = sorted(
        (r["pid"], r["n"], r["first"])
        for r in ranged.groupBy("pid").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first")).collect()
    )
    targets = []
    offset = 0
    for pid, cnt, first in parts:
        for r in ranks:
            if offset <= r < offset + cnt:
                targets.append((pid, first + (r - offset), r))
        offset += cnt
    cond = None
    for pid, pos, _ in targets:
        c = (F.col("pid") == pid) & (F.col("pos") == pos)
        cond = c if cond is None else (cond | c)
    got = {(r["pid"], r["pos"]): r["v"] for r in ranged.filter(cond).select("pid", "pos", "v").collect()}
    by_rank = {r: got[(pid, pos)] for pid, pos, r in targets}
    return {p: by_rank[lo] + (by_rank[hi] - by_rank[lo]) * frac for p, (lo, hi, frac) in wanted.items()}


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per p with an approximate quantile (rank error about n/accuracy),
    computed by mergeable sketches in a single aggregation."""
    agg = df.agg(F.percentile_approx(F.col(col), list(probs), accuracy).alias("qs"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return (
        agg.filter(F.col("qs").isNotNull())
        .select(F.explode(F.arrays_zip(ps.alias("p"), F.col("qs").alias("value"))).alias("z"))
        .select(F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"))
    )
