"""Job outputs that readers always find whole.

Every run writes a new version folder; Spark puts `_SUCCESS` into it when all files
are there. Readers take the newest version that has it, so a run that stops midway
leaves the last good output in place, and results being read are never replaced."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, out_dir: str, *by: str, form: str = "parquet") -> str:
    """Writes `df` as the newest version under `out_dir`, in one folder for each value
    of the columns `by`. Returns the version's path."""
    path = os.path.join(out_dir, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    if by:  # few files per folder; adaptive execution splits large folders over tasks
        df = df.hint("rebalance", *by)
    writer = df.write.option("header", True) if form == "csv" else df.write
    writer.partitionBy(*by).format(form).save(path)
    return path


def latest(spark: SparkSession, out_dir: str) -> str | None:
    """Path of the newest complete version under `out_dir`, if there is one."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version-*/_SUCCESS")) or []
    return max((s.getPath().getParent().toString() for s in done), default=None)
