"""End-to-end jobs: the historical replay run with its written outputs and
run summary, the forecast of an uploaded file with the fitted model, and the
feed refresh that records new feed events and replaces the latest plan view."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.operators.ingest import ingest_events
from roadplan.operators.quantiles import exact_quantiles
from roadplan.operators.targets import with_duration_target
from roadplan.plans import feeds, uploads
from roadplan.plans.history import clean_incidents, ingest_incidents, modelling_frame
from roadplan.plans.incidents import write_ingest
from roadplan.plans.models import importances, score, train_or_load
from roadplan.plans.replay import (
    daily_playbook, forecast, lift, lift_allocations, plan_days, replay_kpis, replay_log,
)
from roadplan.plans.upload_files import ingest_upload_files, log_errors
from roadplan.session import materialise, scratch_path
from roadplan.sources.outputs import latest, publish
from roadplan.sources.tables import read_table


def gbm_base(model):
    """Base forecaster adding the model's prediction as `base`."""
    def add(rows: DataFrame) -> DataFrame:
        return score(model, rows).select(*rows.columns, F.col("gbm_pred").alias("base"))
    return add


def replay_with_model(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT,
                      out_dir: str | None = None) -> dict:
    """Ingest, split, synthetic target, model fit on training rows, analogs,
    blend with the model's forecast, daily playbooks, replay log, KPIs and
    lift. Outputs are written under out_dir; returns the summary record."""
    out_dir = out_dir or scratch_path(spark, "historical_replay")
    ingest = ingest_incidents(spark, data_dir)
    write_ingest(ingest, os.path.join(out_dir, "ingest"))
    clean = materialise(ingest.clean)
    frame = materialise(modelling_frame(clean, cfg))
    train = frame.filter(F.col("split") == "train")
    model, fp, action = train_or_load(spark, train, cfg)
    queries = gbm_base(model)(frame.filter(F.col("split") == "replay"))
    pool = train.filter((F.col("observed") == 1) & F.col("y").isNotNull())
    scored = forecast(queries, pool, cfg, base=F.col("base"))
    plan = materialise(plan_days(scored, cfg))
    publish(daily_playbook(plan), os.path.join(out_dir, "playbook"), "slice")
    log = replay_log(plan)
    publish(log, os.path.join(out_dir, "replay_log"), "slice")
    kpis = replay_kpis(log).first().asDict()
    lifts = {r["mode"]: r.asDict() for r in lift(lift_allocations(plan, cfg)).collect()}
    dur = with_duration_target(clean)
    n_all = dur.count()
    n_obs = dur.filter(F.col("observed") == 1).count()
    q = exact_quantiles(dur.filter(F.col("observed") == 1), "y", [0.5, 0.9])
    split_rows = {r["split"]: r["n"] for r in frame.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = sorted(importances(model), key=lambda t: (-t[1], t[0]))[:10]
    record = {
        "train_rows": int(split_rows.get("train", 0)), "replay_rows": int(split_rows.get("replay", 0)),
        "cut_ts": str(frame.select("cut_ts").first()["cut_ts"]),
        "model_fingerprint": fp, "model_action": action,
        **{f"kpi_{k}": v for k, v in kpis.items()},
        "lift_vs_none_pct": lifts.get("system", {}).get("lift_vs_none_pct"),
        "system_vs_uniform_pct": lifts.get("system", {}).get("system_vs_uniform_pct"),
        "vehicle_hours_none": lifts.get("none", {}).get("vehicle_hours"),
        "vehicle_hours_uniform": lifts.get("uniform", {}).get("vehicle_hours"),
        "vehicle_hours_system": lifts.get("system", {}).get("vehicle_hours"),
        "duration_observed_share": (n_obs / n_all) if n_all else None,
        "duration_median_min": q[0.5], "duration_p90_min": q[0.9],
        "top_features": [f for f, _ in top],
    }
    summary = spark.createDataFrame([(json.dumps(record, default=str),)], "summary string").coalesce(1)
    publish(summary, os.path.join(out_dir, "run_summary"), form="text")
    return record


SUMMARY_SCHEMA = (
    "train_rows bigint, replay_rows bigint, cut_ts string, model_fingerprint string, model_action string, "
    "kpi_n_events bigint, kpi_n_observed bigint, kpi_mae double, kpi_rmse double, kpi_vehicle_hours double, "
    "kpi_mean_clearance_min double, kpi_playbooks bigint, kpi_officers_total bigint, lift_vs_none_pct double, "
    "system_vs_uniform_pct double, vehicle_hours_none double, vehicle_hours_uniform double, "
    "vehicle_hours_system double, duration_observed_share double, duration_median_min double, "
    "duration_p90_min double, top_features array<string>"
)


def _summary_frame(spark: SparkSession, record: dict) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in SUMMARY_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(record.get(c) for c in cols)], SUMMARY_SCHEMA)


def historical_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole replay job; returns its run summary as one row."""
    return _summary_frame(spark, replay_with_model(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes, replay KPIs, lift, duration statistics and top features."""
    return _summary_frame(spark, replay_with_model(spark, data_dir))


def _history(spark: SparkSession, data_dir: str, cfg: PlanConfig) -> DataFrame:
    return materialise(modelling_frame(clean_incidents(spark, data_dir), cfg, split=False))


def forecast_upload(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Ledger of every usable upload, forecast with the stored (or freshly
    fitted) model blended with analogs. Uploads without a usable row are listed with
    the reason under `forecast_upload_errors` in the job folder."""
    errors = log_errors(read_table(spark, data_dir, "upcoming_log"))
    publish(errors, scratch_path(spark, "forecast_upload_errors"), form="json")
    history = _history(spark, data_dir, cfg)
    model, _, _ = train_or_load(spark, history, cfg)
    rows = uploads.ingest_uploads(spark, data_dir).clean
    plan = materialise(uploads.plan_uploads(history, rows, cfg, base_forecaster=gbm_base(model)))
    return uploads.ledger_rows(plan, cfg).select(*uploads.LEDGER_COLUMNS)


def forecast_upload_files(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Officer plan of every uploaded CSV file, one pool for each file. Under `out_dir`
    also each file's ledger, by file in `ledgers`, and in `errors` the files that
    cannot be used, with the reason."""
    out_dir = out_dir or scratch_path(spark, "forecast_upload_files")
    rows = ingest_upload_files(spark, data_dir, out_dir).withColumn("row_key", F.concat_ws(":", "event_id", "record_no"))
    history = uploads.history_frame(spark, data_dir, cfg)
    plan = materialise(uploads.plan_uploads(history, rows.withColumnRenamed("file_id", "upload_id").drop("record_no"), cfg))
    publish(uploads.ledger_rows(plan, cfg).select(*uploads.LEDGER_COLUMNS), f"{out_dir}/ledgers", "upload_id")
    return plan.select(
        F.col("upload_id").alias("file_id"), F.element_at(F.split("row_key", ":"), -1).cast("int").alias("record_no"), "event_id",
        "predicted", "population_exposure", "score", F.col("rank").cast("int").alias("rank"),
        F.col("officers").cast("int").alias("officers"), "analog_ids")


def feed_rows_as_upload(rows: DataFrame, upload_id) -> DataFrame:
    """Normalised feed rows in the raw upload layout (all text)."""
    return rows.select(F.lit(upload_id).cast("long").alias("upload_id"),
                       *[F.col(c).cast("string").alias(c) for c in feeds.UPCOMING_COLUMNS])


def plan_feed_rows(history: DataFrame, rows: DataFrame, upload_id, cfg: PlanConfig, model=None) -> DataFrame:
    res = ingest_events(feed_rows_as_upload(rows, upload_id), scope_cols=["upload_id"], carry_cols=["upload_id"])
    plan = uploads.plan_uploads(history, res.clean, cfg, base_forecaster=gbm_base(model) if model else None)
    return uploads.ledger_rows(plan, cfg).select(*uploads.LEDGER_COLUMNS)


def feed_refresh(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Normalise feed drops, record events with new ids as seen, forecast them
    against the history and publish the plan as the newest view. Readers keep the one
    before if any step fails or nothing is new; it is then returned again."""
    out_dir = out_dir or scratch_path(spark, f"feed_refresh-{uuid.uuid4().hex}")
    rows = feeds.normalised_feed(spark, data_dir)
    unresolved = rows.filter(~F.col("resolved")).count()
    store_dir = os.path.join(out_dir, "seen_store")
    fresh = materialise(feeds.first_drop_rows(rows.filter("resolved"), feeds.seen_ids(spark, data_dir, store_dir)))
    history = _history(spark, data_dir, cfg)
    model, _, _ = train_or_load(spark, history, cfg)
    view = materialise(plan_feed_rows(history, fresh, 0, cfg, model))
    views = os.path.join(out_dir, "view")
    if view.isEmpty():
        last = latest(spark, views)
        return spark.read.schema(view.schema).json(last) if last else view
    publish(view.withColumn("unresolved_events", F.lit(unresolved)), views, form="json")
    feeds.append_to_store(fresh, store_dir)  # last: events of a failed run are new again in the next
    return view
