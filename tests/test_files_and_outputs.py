"""Readers of CSV and feed files, and outputs that stay whole. All files and rows are
made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from roadplan.sources.outputs import latest, publish

HEADER = "id,event_type,event_cause,latitude,longitude,start_datetime"
ROW = "A1,planned,procession,12.9,77.6,2024-05-02 10:00:00+00"


def test_a_failed_run_leaves_the_last_output(spark, tmp_path):
    out = str(tmp_path / "out")
    assert latest(spark, out) is None
    publish(spark.range(5), out)
    with pytest.raises(Exception, match="stopped midway"):
        publish(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id")).alias("id")), out)
    assert spark.read.parquet(latest(spark, out)).count() == 5
    second = publish(spark.range(6).withColumn("day", F.col("id") % 2), out, "day")
    assert latest(spark, out).endswith(second.rsplit("/", 1)[1])
    assert spark.read.parquet(second).filter("day = 1").count() == 3
