"""From forecasts to plans: analog weighting and blending, chokepoint
ranking per slice, pool-limited officer allocation and delay mitigation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.operators.numbering import number_within_groups


def analog_weight(cfg: PlanConfig = DEFAULT) -> Column:
    """Weight of the analog estimate: coverage x agreement, halved below the
    minimum support, capped; 0 without analogs. Needs support, spread, estimate."""
    support = F.col("support").cast("double")
    coverage = F.least(F.lit(1.0), F.greatest(F.lit(0.0), support / cfg.analog_k))
    agreement = 1 / (1 + F.pow(F.col("spread") / F.greatest(F.col("estimate"), F.lit(1.0)), 2))
    w = coverage * agreement
    w = F.when(F.col("support") < cfg.analog_min_support, w * 0.5).otherwise(w)
    w = F.least(w, F.lit(cfg.analog_weight_cap))
    return F.when(F.col("support") == 0, F.lit(0.0)).otherwise(w)


def blended(base: Column) -> Column:
    """max(0, w estimate + (1 - w) base), or max(0, base) without analogs;
    null when the base forecast is null. Needs w, estimate, support."""
    mix = F.col("w") * F.col("estimate") + (1 - F.col("w")) * base
    value = F.when(F.col("support") == 0, base).otherwise(mix)
    return F.when(base.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), value))


def rank_in_slices(df: DataFrame, slice_cols: list[str], score: str = "score",
                   key: str = "row_key", out_col: str = "rank") -> DataFrame:
    """rank = 1, 2, ... within each slice by score descending, ties by key.
    Skew-safe: a slice holding most rows is split across tasks."""
    ranked = number_within_groups(
        df, slice_cols, [F.col(score).desc_nulls_last(), F.col(key).asc()], tie_col=key, out_col=out_col)
    return ranked


def allocation(rank: Column, n: Column, cfg: PlanConfig = DEFAULT, pool: Column | None = None) -> Column:
    """Officers for rank r of n in a slice with pool P, min m, max M, in closed
    form of the two-pass greedy (everyone reached gets m, leftovers fill the
    top ranks up to M): R = min(n, P div m), L = P - R m,
    officers = m + clip(L - (r-1)(M-m), 0, M-m) for r <= R, else 0."""
    m, mx = cfg.officers_min, cfg.officers_max
    p = pool if pool is not None else F.lit(cfg.officer_pool)
    reach = F.least(n, F.floor(p / m)).cast("long")
    left = p - reach * m
    extra = F.least(F.lit(mx - m), F.greatest(F.lit(0), left - (rank - 1) * (mx - m)))
    return F.when((n <= 0) | (p <= 0), F.lit(0)).when(rank <= reach, m + extra).otherwise(F.lit(0)).cast("int")


def with_slice_sizes(df: DataFrame, slice_cols: list[str], out_col: str = "slice_n") -> DataFrame:
    """Row count of each slice next to every row (pre-aggregated, then joined)."""
    sizes = df.groupBy(*slice_cols).agg(F.count(F.lit(1)).alias(out_col))
    return df.join(sizes, slice_cols)


def allocate(df: DataFrame, slice_cols: list[str], rank_col: str = "rank",
             cfg: PlanConfig = DEFAULT, out_col: str = "officers") -> DataFrame:
    sized = with_slice_sizes(df, slice_cols)
    return sized.withColumn(out_col, allocation(F.col(rank_col), F.col("slice_n"), cfg)).drop("slice_n")


def top_ranks(df: DataFrame, slice_cols: list[str], order: list[Column], limit: int,
              out_col: str) -> DataFrame:
    """The first `limit` rows of each slice in the given order with their
    position (partial top-k before the shuffle, so large slices stay cheap)."""
    w = Window.partitionBy(*slice_cols).orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(w)).filter(F.col(out_col) <= limit)


def mitigated(outcome: Column, officers: Column, cfg: PlanConfig = DEFAULT) -> Column:
    """Delay after deployment: outcome (1 - 0.35 (1 - exp(-officers / 2)))."""
    return outcome * (1 - cfg.mitigation_max * (1 - F.exp(-officers.cast("double") / cfg.mitigation_k)))
