"""Streams over several file drops, with a stop and restart, end with exactly the
rows that one run over all drops gives."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os

import pandas as pd
from roadplan.streaming import seen_stream


EVENT = "struct<title:string,kind:string,venue:string,start:string,end:string,closure:boolean,priority:string,lat:double,lon:double>"


def test_seen_store_keeps_the_earliest_row_of_every_id(spark, tmp_path):
    """Feed drops made up for the test. The last one arrives late but landed first."""
    def event(title, priority=None):
        return (title, "vip", None, "2024-05-20 10:00+00", None, None, priority, 12.5, 77.5)

    def land(drop, day, *events):
        spark.createDataFrame(
            [(drop, f"{drop}.json", dt.datetime(2024, 5, day), None, list(events))],
            f"drop_id long, file_name string, landed_at timestamp, comment string, events array<{EVENT}>",
        ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_drops.parquet")

    def held():
        return {(r["address"], r["priority"], r["drop_id"], r["position"]) for r in seen_stream.current_store(spark, out).collect()}

    def run():
        seen_stream.start(spark, str(tmp_path), f"{tmp_path}/feed_drops.parquet/", out, f"{tmp_path}/progress").awaitTermination()

    out = f"{tmp_path}/out"
    spark.createDataFrame([("Nowhere", None, None)], "place string, lat double, lon double").write.parquet(f"{tmp_path}/geocode_cache.parquet")
    spark.createDataFrame([(None,), ("FEED" + hashlib.md5(b"known2024-05-20 10:00+00").hexdigest()[:12],)], "id string").write.parquet(
        f"{tmp_path}/seen_store.parquet")
    assert held() == set()
    land(5, 5, event("known"), event("walk", "first"), event("walk", "second"))
    run()
    assert held() == {(None, "first", 5, 2)}
    run()  # nothing new
    land(6, 6, event("walk", "again"), event("match"))
    land(7, 3, event("match", "late"))
    land(8, 7)
    run()
    assert held() == {(None, "first", 5, 2), (None, "late", 7, 1)}
    land(9, 9, event("walk"), event("match"))
    land(10, 2, event("match", "latest"))
    run()
    assert held() == {(None, "first", 5, 2), (None, "latest", 10, 1)}
    assert spark.read.parquet(*glob.glob(f"{out}/store/batch=*/bucket=*")).count() == 4  # repeats are not stored


def test_stored_ids_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("a",), ("b",), (None,)], "id string").write.parquet(str(tmp_path / "seen_store.parquet"))
    new = spark.createDataFrame([("b",), ("c",)], "id string").join(seen_stream.stored_ids(spark, str(tmp_path)), "id", "left_anti")
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert [r["id"] for r in new.collect()] == ["c"]
