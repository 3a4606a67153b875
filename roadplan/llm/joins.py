"""Joining whole documents with a narrow table that has one row for each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000  # of a few numbers and a short text each, some 20 MB
SALTS = 64


def join_narrow(rows: DataFrame, table: DataFrame, on: list[str], spread: Column) -> DataFrame:
    """Inner join of `rows` with `table` on the columns `on`, nulls equal to nulls.

    `table` is counted first and sent to all tasks if it is small, so `rows` stay
    where they are. A larger one is repeated `SALTS` times and each key's rows are
    dealt over so many tasks by `spread`, a whole number that varies within a key."""
    keys = table.withColumnsRenamed({c: f"__key_{c}" for c in on})
    same = F.lit(True)
    for c in on:
        same &= F.col(c).eqNullSafe(F.col(f"__key_{c}"))
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), same).select(*rows.columns, *[c for c in table.columns if c not in on])
    salted = keys.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("__deal", F.pmod(spread, F.lit(SALTS)).cast("int"))
    return dealt.join(salted, same & (F.col("__deal") == F.col("__salt"))).select(
        *rows.columns, *[c for c in table.columns if c not in on])
