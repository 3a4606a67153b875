"""The scheduled refresh: every landed feed drop is planned, the last good plan is served."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.plans import feeds, uploads
from roadplan.session import materialise, scratch_path
from roadplan.sources.outputs import publish
from roadplan.sources.tables import read_table


def refresh_plans(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Plans of all feed drops, each with its own officers; `in_view` marks the plan
    that is served after the last drop, which is the last one with any rows.

    Under `out_dir`, `view` has the served plan as its newest version, `refused` lists
    drops without an event to plan, and events with new ids are added to `seen_store`.
    Events are planned whether or not they have been seen before."""
    out_dir = out_dir or scratch_path(spark, f"refresh-{uuid.uuid4().hex}")
    drops = read_table(spark, data_dir, "feed_drops").select("drop_id", "landed_at")
    rows = materialise(feeds.normalised_feed(spark, data_dir).filter("resolved"))
    clean = materialise(feeds.clean_feed_rows(rows, "drop_id").withColumnRenamed("drop_id", "upload_id"))
    plan = materialise(uploads.plan_uploads(uploads.history_frame(spark, data_dir, cfg), clean, cfg).select(
        F.col("upload_id").alias("drop_id"), "position", "event_id", "predicted", "population_exposure", "score",
        F.col("rank").cast("int").alias("rank"), "officers", "analog_ids"))
    planned = plan.select("drop_id").distinct()
    refused = drops.join(planned, "drop_id", "left_anti").withColumn("reason", F.lit("no_events"))
    publish(refused, f"{out_dir}/refused", form="json")
    served = drops.join(planned, "drop_id").agg(F.max_by("drop_id", F.struct("landed_at", "drop_id"))).first()[0]
    if served is not None:
        publish(plan.filter(F.col("drop_id") == served), f"{out_dir}/view", form="json")
    store_dir = f"{out_dir}/seen_store"
    feeds.append_to_store(materialise(feeds.first_drop_rows(rows, feeds.seen_ids(spark, data_dir, store_dir))), store_dir)
    return plan.withColumn("in_view", F.col("drop_id").eqNullSafe(F.lit(served)))
