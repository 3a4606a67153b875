"""Feed normalisation on built drops, and laws of upload plans and overrides."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from conftest import data_dir
from roadplan.plans import uploads

EVENT = "struct<title:string,kind:string,venue:string,start:string,end:string,closure:boolean,priority:string,lat:double,lon:double>"


def test_upload_plan_laws(spark):
    d = data_dir("sf0.01")
    plan = uploads.upload_plans(spark, d)
    per = plan.groupBy("upload_id").agg(F.sum("officers").alias("used"), F.count(F.lit(1)).alias("n"),
                                        F.max("rank").alias("max_rank"))
    for r in per.collect():
        assert r["used"] <= 12 and r["max_rank"] == r["n"]
    led = uploads.ledger_rows(plan)
    assert led.groupBy("upload_id").count().filter("count > 30").count() == 0
    applied = uploads.apply_overrides(plan, spark.read.parquet(f"{d}/plan_overrides.parquet"))
    bad = applied.filter(F.col("overridden") & ((F.col("officers_final") < 0) | (F.col("officers_final") > 12)))
    assert bad.count() == 0


def test_latest_override_wins(spark):
    # Overrides made up for the test.
    ov = spark.createDataFrame([
        (1, " E1 ", 3, "a", dt.datetime(2024, 5, 1, 10), "op1"),
        (2, "E1", 5, "b", dt.datetime(2024, 5, 1, 10), "op2"),
        (3, "E1", 20, "too many", dt.datetime(2024, 5, 2), "op3"),
        (4, "E2", None, "none", dt.datetime(2024, 5, 2), "op3"),
    ], "override_id long, event_id string, officers int, reason string, overridden_at timestamp, operator string")
    got = {r["event_id"]: (r["override_officers"], r["override_reason"]) for r in uploads.latest_overrides(ov).collect()}
    assert got == {"E1": (5, "b")}
