"""Per-incident features: cyclical UTC calendar encodings, 0/1 flags,
footprint length, population exposure and concurrency."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, HIGH_EXPOSURE_CAUSES, PlanConfig
from roadplan.functions.geo import haversine_km
from roadplan.operators.proximity import ProximitySpec, count_earlier_neighbours

TIME_FEATURE_COLUMNS = [
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "doy_sin", "doy_cos", "is_weekend",
    "hour_raw", "is_planned", "requires_closure", "is_high_priority", "is_linear",
    "authenticated", "is_corridor",
]

CATEGORY_FEATURES = ["event_cause", "corridor", "zone", "veh_type"]

FEATURE_FRAME_COLUMNS = [
    "row_key", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "doy_sin", "doy_cos", "is_weekend",
    "hour_raw", "is_planned", "requires_closure", "is_high_priority", "is_linear",
    "authenticated", "event_cause", "corridor", "zone", "veh_type", "event_span_km",
    "is_corridor", "concurrent_events",
]

# Trained features: every feature column except the raw hour.
TRAINED_FEATURES = [c for c in FEATURE_FRAME_COLUMNS if c not in ("row_key", "hour_raw")]


def flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("int")


def is_corridor(corridor: Column) -> Column:
    return flag(corridor.isNotNull() & (corridor != "Non-corridor"))


def weekday_monday0(ts: Column) -> Column:
    return F.weekday(ts)


def with_time_features(df: DataFrame) -> DataFrame:
    """Adds the cyclical encodings and 0/1 flags (UTC hour, Monday-0 weekday,
    day of year over 366)."""
    h = F.hour("start_dt")
    w = weekday_monday0(F.col("start_dt"))
    y = F.dayofyear("start_dt")
    two_pi = 2 * math.pi
    return df.select(
        "*",
        F.sin(two_pi * h / 24).alias("hour_sin"), F.cos(two_pi * h / 24).alias("hour_cos"),
        F.sin(two_pi * w / 7).alias("dow_sin"), F.cos(two_pi * w / 7).alias("dow_cos"),
        F.sin(two_pi * y / 366).alias("doy_sin"), F.cos(two_pi * y / 366).alias("doy_cos"),
        (w >= 5).cast("int").alias("is_weekend"),
        h.cast("int").alias("hour_raw"),
        flag(F.col("event_type") == "planned").alias("is_planned"),
        flag(F.col("requires_road_closure")).alias("requires_closure"),
        flag(F.col("priority") == "High").alias("is_high_priority"),
        flag(F.col("is_linear")).alias("is_linear_i"),
        flag(F.col("authenticated")).alias("authenticated_i"),
        is_corridor(F.col("corridor")).alias("is_corridor"),
    )


def time_features(clean: DataFrame) -> DataFrame:
    df = with_time_features(clean)
    return df.select("row_key", *[
        F.col(f"{c}_i").alias(c) if c in ("is_linear", "authenticated") else F.col(c)
        for c in TIME_FEATURE_COLUMNS])


def event_span_km(df_lat="lat", df_lon="lon") -> Column:
    """Start-to-end great-circle length for linear incidents, 0 for point
    incidents, null when a linear incident lacks start coordinates."""
    return (
        F.when(~F.col("is_linear"), F.lit(0.0))
        .when(F.col(df_lat).isNull() | F.col(df_lon).isNull(), F.lit(None).cast("double"))
        .otherwise(haversine_km(F.col(df_lat), F.col(df_lon), F.col("end_lat"), F.col("end_lon")))
    )


def population_exposure() -> Column:
    """1 + 0.8 corridor + 0.6 crowd-drawing cause + 0.4 road closure, in [1, 2.8]."""
    return (
        F.lit(1.0)
        + 0.8 * is_corridor(F.col("corridor"))
        + 0.6 * flag(F.col("event_cause").isin(*HIGH_EXPOSURE_CAUSES))
        + 0.4 * flag(F.col("requires_road_closure"))
    )


def concurrency(clean: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """row_key, concurrent_events: earlier incidents within the window and radius."""
    spec = ProximitySpec(cfg.concurrency_radius_km, cfg.concurrency_window_hours, cells_per_radius=2)
    pts = clean.select("row_key", "start_dt", "lat", "lon")
    return count_earlier_neighbours(pts, pts, spec)


def feature_frame(clean: DataFrame, concurrent: DataFrame | None = None,
                  cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Full feature row per clean incident. The clean columns are kept too, so
    targets, analog search and planning can work from one frame."""
    if concurrent is None:
        concurrent = concurrency(clean, cfg)
    df = with_time_features(clean)
    df = df.withColumn("event_span_km", event_span_km())
    df = df.withColumn("population_exposure", population_exposure())
    return df.join(concurrent, "row_key", "left").fillna({"concurrent_events": 0})


def select_feature_frame(features: DataFrame) -> DataFrame:
    cols = []
    for c in FEATURE_FRAME_COLUMNS:
        if c in ("is_linear", "authenticated"):
            cols.append(F.col(f"{c}_i").alias(c))
        else:
            cols.append(F.col(c))
    return features.select(*cols)
