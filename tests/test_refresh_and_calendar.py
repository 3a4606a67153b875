"""Plans of feed drops and of the city calendar, on a few made-up events."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from roadplan.plans import refresh
from roadplan.sources.outputs import latest
from roadplan.sources.tables import read_table

DAY = dt.datetime(2024, 5, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Three drops, the last without events, one upload and one file; no pages."""
    path = str(tmp_path_factory.mktemp("city"))
    small = data_dir("sf0.001")
    read_table(spark, small, "incident_log").limit(200).write.parquet(f"{path}/incident_log.parquet")
    tables = {t: read_table(spark, small, t).schema for t in (
        "feed_drops", "upcoming_log", "upload_files", "provider_pages", "geocode_cache", "seen_store")}

    def event(title, start):
        return (title, "concert", "Hall", start, None, True, "High", 12.9, 77.6)

    def upload(upload_id, day, event_id, start):
        return (upload_id, DAY + dt.timedelta(days=day), event_id, "planned", "protest", "12.9", "77.6", "Gate", "TRUE", start, "", "active", "High", "")

    a, b = event("A", "2024-06-01 10:00:00"), event("B", "2024-06-02 10:00:00")
    rows = {
        "feed_drops": [(1, "a.json", DAY, "", [a, a]), (2, "b.json", DAY + dt.timedelta(hours=1), "", [a, b, event("no start", "soon")]),
                       (3, "c.json", DAY + dt.timedelta(hours=2), "", [])],
        "upcoming_log": [upload(5, 1, "U1", "2024-06-01 09:00:00"), upload(6, 2, "U1", "2024-06-03 09:00:00"), upload(5, 1, "U2", "2024-06-01 11:00:00")],
        "upload_files": [(9, "u.csv", DAY + dt.timedelta(days=2),
                          "id,event_type,event_cause,latitude,longitude,start_datetime\nU1,planned,protest,12.9,77.6,2024-06-04 09:00:00\n")],
    }
    for name, schema in tables.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_every_event_of_a_drop_is_planned(spark, folder, tmp_path):
    plan = refresh.refresh_plans(spark, folder, out_dir=str(tmp_path)).collect()
    assert sorted((r["drop_id"], r["position"], r["in_view"]) for r in plan) == [
        (d, p, d == 2) for d, p in sorted({(r["drop_id"], r["position"]) for r in plan})]
    assert [sum(r["drop_id"] == d for r in plan) for d in (1, 2, 3)] == [2, 2, 0]
    assert all(sum(r["officers"] for r in plan if r["drop_id"] == d) == 8 for d in (1, 2))
    view = spark.read.json(latest(spark, f"{tmp_path}/view"))
    assert {r["drop_id"] for r in view.collect()} == {2}
    assert [r["drop_id"] for r in spark.read.json(latest(spark, f"{tmp_path}/refused")).collect()] == [3]
    assert spark.read.parquet(latest(spark, f"{tmp_path}/seen_store")).select("id").distinct().count() == 3
