"""Column rules of raw event files: required, optional and extra columns.

Only column names are inspected, so the check runs before any row is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from roadplan.config import OPTIONAL_COLUMNS, REQUIRED_COLUMNS

RAW_EVENT_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS


class MissingColumnsError(ValueError):
    """A raw event file lacks required columns; all of them are named."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("event file is missing required columns: " + ", ".join(self.missing))


def missing_required(columns: list[str]) -> list[str]:
    present = set(columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]


def conform_event_columns(raw: DataFrame) -> DataFrame:
    """Fail on missing required columns; add absent optional ones as null text.
    Extra columns stay in place (callers select what they need)."""
    missing = missing_required(raw.columns)
    if missing:
        raise MissingColumnsError(missing)
    for c in OPTIONAL_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw


SCHEMA_CHECK_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("required", BooleanType(), False),
    StructField("present", BooleanType(), False),
    StructField("ok", BooleanType(), False),
])


def schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, known column): required flag, presence, and
    whether the table as a whole carries every required column."""
    rows = []
    for name, df in tables.items():
        present = set(df.columns)
        ok = all(c in present for c in REQUIRED_COLUMNS)
        for c in RAW_EVENT_COLUMNS:
            rows.append((name, c, c in REQUIRED_COLUMNS, c in present, ok))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
