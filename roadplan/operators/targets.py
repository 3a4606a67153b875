"""Delay targets: the censored clearance duration observed in the log, and a
reproducible synthetic delay (signal plus keyed noise) for replays.

Targets are looked up by name, so jobs can switch between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplan.config import BASE_DELAY_MIN, DEFAULT, DEFAULT_BASE_DELAY_MIN, PlanConfig
from roadplan.functions.hashing import keyed_standard_normal


def minutes_between(a: Column, b: Column) -> Column:
    """(b - a) in minutes, microsecond exact."""
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(60_000_000.0)


def resolution_minutes() -> Column:
    """Minutes from start to the earliest of resolved, closed and end times."""
    return minutes_between(F.col("start_dt"), F.least("resolved_dt", "closed_dt", "end_dt"))


def with_duration_target(df: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    m = resolution_minutes()
    cap = cfg.duration_cap_min
    fallback = F.greatest(minutes_between(F.col("start_dt"), F.coalesce("created_dt", "start_dt")), F.lit(1.0))
    y = F.when((m >= 0) & (m <= cap), m).when(m > cap, F.lit(cap)).otherwise(fallback)
    observed = F.when((m >= 0) & (m <= cap), 1).otherwise(0)
    return df.withColumn("y", y.cast("double")).withColumn("observed", observed.cast("int"))


def duration_class(cfg: PlanConfig = DEFAULT) -> Column:
    m = resolution_minutes()
    return (
        F.when(m.isNull(), "none").when(m < 0, "negative")
        .when(m > cfg.duration_cap_min, "over_cap").otherwise("observed")
    )


def base_delay() -> Column:
    """Base delay minutes of the incident's cause."""
    m = F.create_map(*[x for k, v in BASE_DELAY_MIN.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[F.col("event_cause")], F.lit(DEFAULT_BASE_DELAY_MIN))


def rush_factor(hour: Column) -> Column:
    return 1 + 0.4 * (F.exp(-F.pow(hour - 9, 2) / 4) + F.exp(-F.pow(hour - 18, 2) / 4))


def synthetic_signal() -> Column:
    """Deterministic delay signal (minutes) from cause, flags, concurrency,
    footprint and rush hour; null when the footprint is unknown. Needs the
    feature-frame columns."""
    core = (
        base_delay() + 12 * F.col("requires_closure") + 6 * F.col("is_high_priority")
        + 8 * F.col("is_corridor") + 5 * F.sqrt(F.col("concurrent_events").cast("double"))
        + 3 * F.col("event_span_km")
    )
    return core * rush_factor(F.hour("start_dt").cast("double"))


def with_synthetic_target(df: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """signal, and y = clip(signal + 0.15 signal z, 0, 180) with z a standard
    normal drawn from md5 of the seed and row_key: identical on any
    partitioning or row order."""
    df = df.withColumn("signal", synthetic_signal())
    z = keyed_standard_normal(cfg.seed, F.col("row_key"))
    y = F.when(F.col("signal").isNotNull(), F.least(
        F.lit(cfg.synthetic_cap_min),
        F.greatest(F.lit(0.0), F.col("signal") + cfg.noise_scale * F.col("signal") * z)))
    return (
        df.withColumn("y", y)
        .withColumn("observed", F.when(F.col("signal").isNotNull(), F.lit(1)).cast("int"))
    )


TargetBuilder = Callable[[DataFrame, PlanConfig], DataFrame]

TARGETS: dict[str, TargetBuilder] = {
    "synthetic": with_synthetic_target,
    "duration": with_duration_target,
}


def with_target(df: DataFrame, name: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Apply a registered target by name (adds y and observed)."""
    try:
        builder = TARGETS[name]
    except KeyError:
        raise ValueError(f"unknown target {name!r}; choose one of {sorted(TARGETS)}") from None
    return builder(df, cfg)
