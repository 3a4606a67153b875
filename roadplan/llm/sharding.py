"""Sharding by jump consistent hashing.

A stable key and the number of shards decide a row's shard; there is no table of
ring positions to keep. With one more shard only the rows that belong into the
new one move. Rows are numbered within their shard without a shuffle or a sort:
each task counts its own rows per shard, and the tasks' counts give the offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from roadplan.llm.joins import join_narrow
from roadplan.session import stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to shards - 1) of each 64-bit key. A key jumps ahead over growing
    shard counts by a random number that depends on the key alone."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        on = ahead < shards
        moving = moving[on]
        shard[moving] = ahead[on]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Jump hash of a column of any type; all nulls have the same shard."""
    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return place(F.xxhash64(key))


def with_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """`docs` with `shard` (0 to shards - 1) and `slot`, the row's number within the
    shard, without gaps from 0. Rows with equal keys, null ones too, share a shard."""
    placed = docs.withColumn("shard", shard_of(F.col(key), shards)).drop("slot")
    schema = StructType([*placed.schema, StructField("__task", IntegerType()), StructField("__nth", LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            shard = batch.column(batch.schema.get_field_index("shard")).to_numpy(zero_copy_only=False)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            nth = np.empty(len(shard), np.int64)
            nth[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen += counts
            columns = [*batch.columns, pa.array(np.full(len(shard), task, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "__task", "__nth"])

    # Stored once: another evaluation could deal the rows to other tasks.
    numbered = stored(placed.mapInArrow(number, schema), "shards")
    before = Window.partitionBy("shard").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("shard", "__task").count()
        .select("shard", "__task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    )
    return (
        join_narrow(numbered, offsets, ["shard", "__task"], F.col("__nth"))
        .select(*placed.columns, (F.col("__offset") + F.col("__nth")).alias("slot"))
    )
