"""Jobs over the incident history: ingest with its side outputs, features,
targets, the chronological split and history fingerprints.

Functions taking (spark, data_dir) read `incident_log` from data_dir."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.operators import features as feat
from roadplan.operators.ingest import CLEAN_COLUMNS, IngestResult, flag_rows, report_counters
from roadplan.operators.proximity import ProximitySpec, neighbour_pairs
from roadplan.operators.quantiles import approx_quantiles, exact_quantiles
from roadplan.operators.split import approx_split, split_cut_us, with_split
from roadplan.operators.targets import (
    duration_class, with_duration_target, with_synthetic_target,
)
from roadplan.plans.history import clean_incidents, ingest_incidents
from roadplan.session import scratch_path
from roadplan.sources.outputs import publish
from roadplan.sources.schema import schema_check as _schema_check
from roadplan.sources.tables import read_table

# ---------------------------------------------------------------- ingest


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned incidents: one row per raw row with an id and a start."""
    return clean_incidents(spark, data_dir)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing a validation rule, with sorted reasons."""
    return ingest_incidents(spark, data_dir).quarantine


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row counters of an ingest run."""
    return report_counters(flag_rows(read_table(spark, data_dir, "incident_log")))


def write_ingest(result: IngestResult, out_dir: str) -> dict[str, str]:
    """Publishes clean table, quarantine and report under `out_dir`; returns their paths."""
    outputs = {"clean_events": result.clean, "quarantine": result.quarantine, "ingest_report": result.report}
    return {name: publish(df, f"{out_dir.rstrip('/')}/{name}") for name, df in outputs.items()}


def ingest_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full ingest run: check columns, clean, write clean rows, quarantine and
    report; returns the written clean table."""
    paths = write_ingest(ingest_incidents(spark, data_dir), out_dir or scratch_path(spark, "ingest"))
    return spark.read.parquet(paths["clean_events"]).select(*CLEAN_COLUMNS)


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required/optional column presence of the raw event tables."""
    tables = {t: read_table(spark, data_dir, t) for t in ("incident_log", "upcoming_log", "seen_store")}
    return _schema_check(spark, tables)


# ---------------------------------------------------------------- features


def _features(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return feat.feature_frame(clean_incidents(spark, data_dir), cfg=cfg)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.time_features(clean_incidents(spark, data_dir))


def event_span(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_incidents(spark, data_dir)
    return clean.select("row_key", feat.event_span_km().alias("event_span_km"))


def exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_incidents(spark, data_dir)
    return clean.select("row_key", feat.population_exposure().alias("population_exposure"))


def concurrency(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return feat.concurrency(clean_incidents(spark, data_dir), cfg)


def nearby_event_pairs(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Every (earlier, later) incident pair within the window and radius."""
    clean = clean_incidents(spark, data_dir).select("row_key", "start_dt", "lat", "lon")
    spec = ProximitySpec(cfg.concurrency_radius_km, cfg.concurrency_window_hours)
    pairs = neighbour_pairs(clean, clean, spec)
    return pairs.select("earlier_key", F.col("row_key").alias("later_key"),
                        (F.col("gap_us") / 60_000_000.0).alias("gap_minutes"), "distance_km")


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.select_feature_frame(_features(spark, data_dir))


# ---------------------------------------------------------------- targets


def synthetic_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_synthetic_target(_features(spark, data_dir)).select("row_key", "signal")


def synthetic_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_synthetic_target(_features(spark, data_dir)).select("row_key", "y", "observed")


def duration_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_duration_target(clean_incidents(spark, data_dir)).select("row_key", "y", "observed")


def duration_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per duration class; all four classes always present."""
    counts = clean_incidents(spark, data_dir).select(duration_class().alias("duration_class")) \
        .groupBy("duration_class").agg(F.count(F.lit(1)).alias("rows"))
    classes = counts.sparkSession.createDataFrame(
        [("observed",), ("over_cap",), ("negative",), ("none",)], "duration_class string")
    return classes.join(F.broadcast(counts), "duration_class", "left") \
        .select("duration_class", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed share and exact median / p90 of observed durations."""
    tgt = with_duration_target(clean_incidents(spark, data_dir))
    counts = tgt.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("observed") == 1).alias("obs")).first()
    q = exact_quantiles(tgt.filter(F.col("observed") == 1), "y", [0.5, 0.9])
    share = (counts["obs"] / counts["n"]) if counts["n"] else None
    return spark.createDataFrame(
        [(share, int(counts["obs"]), q[0.5], q[0.9])],
        "observed_share double, observed_rows bigint, median_min double, p90_min double")


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of observed durations from mergeable sketches."""
    tgt = with_duration_target(clean_incidents(spark, data_dir)).filter(F.col("observed") == 1)
    return approx_quantiles(tgt, "y", [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]) \
        .select("p", F.col("value").alias("value_min"))


# ---------------------------------------------------------------- split


def time_split(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    clean = clean_incidents(spark, data_dir)
    return with_split(clean, split_cut_us(clean, cfg)).select("row_key", "split", "cut_ts")


def time_split_approx(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return approx_split(clean_incidents(spark, data_dir), cfg)


# ---------------------------------------------------------------- fingerprint


def history_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fingerprint of the training history; row order does not matter."""
    return scalable_fingerprint(ingest_incidents(spark, data_dir).clean)


def scalable_fingerprint(rows: DataFrame, *columns: str) -> DataFrame:
    """Order-insensitive fingerprint of `columns` (the ids, unless named), computed in
    one distributed aggregation (count, xor and sum of 64-bit hashes)."""
    hv = F.xxhash64(*(columns or ("event_id",)))
    return rows.agg(F.count(F.lit(1)).alias("rows"),
                   F.bit_xor(hv).alias("x"), F.sum(hv.cast("decimal(38,0)")).alias("s")) \
        .select("rows", F.sha2(F.concat_ws("|", "rows", "x", "s"), 256).substr(1, 16).alias("fingerprint"))


def with_target_frame(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Clean rows with features, signal, synthetic target and split."""
    clean = clean_incidents(spark, data_dir)
    df = with_synthetic_target(feat.feature_frame(clean, cfg=cfg), cfg)
    return with_split(df, split_cut_us(clean, cfg))
