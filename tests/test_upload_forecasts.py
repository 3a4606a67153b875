"""Uploaded CSV files get the plans that the same incidents get as an upload table."""

from __future__ import annotations

import csv
import io
from collections import Counter

from conftest import data_dir
from roadplan.plans import runs, uploads
from roadplan.sources.outputs import latest
from roadplan.sources.tables import read_table


def as_csv(rows: list) -> str:
    text = io.StringIO()
    writer = csv.writer(text)
    writer.writerow([c for c in rows[0].asDict() if not c.startswith("upload")])
    writer.writerows([["" if v is None else v for c, v in r.asDict().items() if not c.startswith("upload")] for r in rows])
    return text.getvalue()


def test_files_are_planned_like_tables(spark, tmp_path):
    folder = str(tmp_path)
    read_table(spark, data_dir("sf0.001"), "incident_log").limit(300).write.parquet(f"{folder}/incident_log.parquet")
    log = read_table(spark, data_dir("sf0.001"), "upcoming_log")
    first = log.agg({"upload_id": "min"}).first()[0]
    rows = log.filter(log["upload_id"] == first).limit(40).collect()
    spark.createDataFrame(rows, log.schema).write.parquet(f"{folder}/upcoming_log.parquet")
    files = [(7, "a.csv", as_csv(rows)), (8, "a.csv", as_csv(rows[:5])), (9, "a.csv", "id\n1\n"), (10, "b.csv", "")]
    spark.createDataFrame(files, "file_id long, file_name string, content string").write.parquet(f"{folder}/upload_files.parquet")

    got = runs.forecast_upload_files(spark, folder, out_dir=f"{folder}/out").collect()
    table = uploads.upload_plan(spark, folder, f"{folder}/plans").collect()

    def plans(found):
        return Counter((r["row_key" if "row_key" in r else "event_id"].split(":")[0], round(r["predicted"], 6)) for r in found)

    whole = [r for r in got if r["file_id"] == 7]
    assert plans(whole) == plans(table) and len(whole) > 20
    for file in (7, 8):
        ranked = sorted((r for r in got if r["file_id"] == file), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert sum(r["officers"] for r in ranked) == min(12, 4 * len(ranked))
        assert len({r["record_no"] for r in ranked}) == len(ranked)
    errors = spark.read.json(latest(spark, f"{folder}/out/errors")).collect()
    assert {r["upload_id"]: r["reason"] for r in errors} == {9: "missing_columns", 10: "unreadable"}
    ledgers = spark.read.parquet(latest(spark, f"{folder}/out/ledgers"))
    assert {r["upload_id"]: r["count"] for r in ledgers.groupBy("upload_id").count().collect()} == {
        7: min(30, len(whole)), 8: sum(r["file_id"] == 8 for r in got)}
