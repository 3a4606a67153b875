"""Chronological train / replay split at a quantile of start time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.operators.quantiles import exact_quantiles


def split_cut_us(clean: DataFrame, cfg: PlanConfig = DEFAULT) -> float | None:
    """Exact quantile of start time in epoch microseconds (linear interpolation)."""
    us = clean.select(F.unix_micros("start_dt").alias("us"))
    return exact_quantiles(us, "us", [cfg.train_quantile])[cfg.train_quantile]


def with_split(df: DataFrame, cut_us: float | None) -> DataFrame:
    """split = 'train' when start_dt <= cut else 'replay'; cut_ts = the cut
    truncated to the microsecond."""
    if cut_us is None:
        return df.withColumn("split", F.lit(None).cast("string")).withColumn("cut_ts", F.lit(None).cast("timestamp"))
    cut_floor = int(math.floor(cut_us))
    return (
        df.withColumn("split", F.when(F.unix_micros("start_dt") <= F.lit(cut_floor), "train").otherwise("replay"))
        .withColumn("cut_ts", F.timestamp_micros(F.lit(cut_floor)))
    )


def approx_split(clean: DataFrame, cfg: PlanConfig = DEFAULT, accuracy: int = 100_000) -> DataFrame:
    """One row: an approximate cut (a start time whose rank is within a small
    fraction of n of the wanted quantile, from a mergeable sketch instead of a
    sort) and the exact number of rows at or before it."""
    us = clean.select(F.unix_micros("start_dt").alias("us"))
    cut = us.agg(F.percentile_approx("us", cfg.train_quantile, accuracy)).first()[0]
    if cut is None:
        return us.agg(F.lit(None).cast("timestamp").alias("cut_ts"), F.lit(0).cast("long").alias("train_rows"))
    return us.agg(
        F.timestamp_micros(F.lit(int(cut))).alias("cut_ts"),
        F.count_if(F.col("us") <= F.lit(int(cut))).cast("long").alias("train_rows"),
    )
