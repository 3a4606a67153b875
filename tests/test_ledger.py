"""Ledger views on a small plan, made up for the test, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadplan.plans import uploads

PLAN = (
    "upload_id long, rank long, event_id string, event_cause string, event_type string, address string, corridor string, "
    "start_dt timestamp, predicted double, population_exposure double, score double, officers int, "
    "requires_road_closure boolean, lat double, lon double, "
    "analogs array<struct<event_id:string,cause:string,address:string>>"
)


@pytest.fixture(scope="module")
def plan(spark):
    day = dt.datetime(2024, 5, 2, 23, 30)
    rows = [
        (1, 1, "A", "protest", "planned", " Long Road 5 , Town", "Ring", day, 50.04, 2.0, 100.0, 4, True, 60.0, 10.0,
         [("H1", "protest", "Old Mill, Town"), ("H2", "others", None)]),
        (1, 2, "B", "accident", "unplanned", None, "Ring", day + dt.timedelta(hours=1), 25.0, 2.0, 50.0, 4, False, 60.00001, 10.0, []),
        (1, 3, "C", "accident", "unplanned", ", Town", None, day, 20.0, 1.0, 20.0, 4, True, None, None, None),
        (1, 4, "D", "others", "unplanned", "x" * 50, None, day, 0.0, 1.0, 0.0, 0, False, 60.0, 10.0, []),
        (2, 1, "E", "others", "planned", None, None, day, 0.4, 1.0, 0.4, 1, False, 0.0, 0.0, []),
    ]
    # One upload with more rows than its ledger shows; the last starts days later.
    rows += [(3, n, f"F{n}", "others", "planned", None, None, day + dt.timedelta(days=n // 31), 1.0, 1.0, 1.0, int(n <= 12),
              n == 31, None, None, []) for n in range(1, 32)]
    return spark.createDataFrame(rows, PLAN)


def by_rank(df, upload=1):
    return {r["rank"]: r for r in df.filter(F.col("upload_id") == upload).collect()}


def test_ledger_fields(plan):
    rows = by_rank(uploads.ledger_rows(plan))
    assert [rows[n]["addr"] for n in range(1, 5)] == ["Long Road 5", "Ring", "Event location", "x" * 40]
    assert [rows[n]["corridor"] for n in range(1, 5)] == ["Ring", "Ring", "Non-corridor", "Non-corridor"]
    assert (rows[1]["start"], rows[2]["start"], rows[1]["predicted_delay"]) == ("23:30", "00:30", 50.0)
    assert [tuple(a) for a in rows[1]["analogs"]] == [("H1", "protest", "Old Mill"), ("H2", "others", "")]
    assert rows[3]["analogs"] == []
    assert set(by_rank(uploads.ledger_rows(plan), 3)) == set(range(1, 31))


def test_ledger_header(spark, plan):
    cleaned = plan.select("upload_id", "event_type").union(spark.createDataFrame([(1, "planned")], "upload_id long, event_type string"))
    rows = {r["upload_id"]: tuple(r)[1:] for r in uploads.header_rows(plan, cleaned).collect()}
    assert rows == {
        1: ("2024-05-02|2024-05-03", 12, 12, 4, 2, 2),
        2: ("2024-05-02", 12, 1, 1, 1, 0),
        3: ("2024-05-02", 12, 12, 31, 31, 1),
    }


def test_severity(plan):
    severity = uploads.severity_rows(uploads.ledger_rows(plan))
    rows = by_rank(severity)
    assert [rows[n]["sev"] for n in range(1, 5)] == [1.0, 0.5, 0.2, 0.0]
    assert [rows[n]["bar_pct"] for n in range(1, 5)] == [100, 59, 34, 18]
    assert [rows[n]["hue"] for n in range(1, 5)] == [None, 45.0, None, 140.0]
    assert [rows[n]["officers_suggested"] for n in range(1, 5)] == [3, 2, 3, 1]
    small = by_rank(severity, 2)[1]  # scores below 1 are not stretched to the whole range
    assert (small["sev"], small["bar_pct"]) == (0.4, 51) and small["hue"] == pytest.approx(64.0)


def test_guidance(plan):
    rows = by_rank(uploads.guidance_rows(uploads.ledger_rows(plan)))
    assert {n: tuple(r)[2:] for n, r in rows.items()} == {
        1: ("full", "divert_off_corridor", True, 4), 2: ("light", "meter_corridor_inflow", False, 4),
        3: ("full", "divert_around_site", False, 4), 4: ("light", "none", False, 0)}


def test_diversion_points(plan):
    rows = by_rank(uploads.diversion_rows(uploads.ledger_rows(plan)))
    assert set(rows) == {1}  # the other closure has no coordinates
    assert tuple(rows[1])[2:] == pytest.approx((59.989189, 9.978378, 60.010811, 10.021622), abs=1e-6)


def test_pins_that_share_a_place_fan_out(plan):
    rows = by_rank(uploads.pin_rows(uploads.ledger_rows(plan)))
    assert {n: r["n"] for n, r in rows.items()} == {1: 0, 2: 1, 4: 2}
    assert (rows[1]["pin_lat"], rows[1]["pin_lon"]) == (60.0, 10.0)
    assert rows[2]["pin_lat"] == pytest.approx(60.00001 + 0.016 * math.cos(2.399))
    assert rows[4]["pin_lon"] == pytest.approx(10 + 0.02 * math.sin(4.798) / 0.5)
