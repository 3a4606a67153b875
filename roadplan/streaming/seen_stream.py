"""Seen-events store kept current from a stream of feed drops.

Each micro-batch is normalised, stripped of ids already in the initial store and
reduced to the earliest occurrence per id by (landed_at, drop_id, position). Of these
only ids that the store lacks, or holds with a later occurrence, are written, so the
store grows with the number of events, not with how often feeds repeat them. Rows lie
in buckets by a hash of the id, and a batch looks only into its own. A row that
replaces an older one says so; readers leave the older one out. All folders carry the
batch id, so a replayed batch replaces itself."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplan.plans.feeds import UPCOMING_COLUMNS, geocode_lookup, normalise_events
from roadplan.session import materialise
from roadplan.sources.feeds import explode_drops
from roadplan.sources.tables import read_table
from roadplan.streaming.common import batch_path, file_stream, job_dirs, newest_batch, run_available

STORE_COLUMNS = ["drop_id", "position", *UPCOMING_COLUMNS]
OCCURRENCE = ["landed_at", "drop_id", "position"]
BUCKETS = 16

STORE_SCHEMA = (
    "drop_id bigint, position int, id string, event_type string, event_cause string, latitude double, "
    "longitude double, address string, requires_road_closure string, start_datetime string, "
    "end_datetime string, status string, priority string, corridor string, landed_at timestamp, "
    "replaces boolean, batch int, bucket int"
)


def earliest_per_id(rows: DataFrame) -> DataFrame:
    best = F.min_by(F.struct(*STORE_COLUMNS, "landed_at"), F.struct(*OCCURRENCE))
    return rows.groupBy("id").agg(best.alias("r")).select("r.*")


def _held(spark: SparkSession, store: str, last_batch: int, buckets: list[int] | None = None) -> DataFrame:
    """Rows that count after `last_batch`, one per id, of all or the given buckets."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(store).filter(F.col("batch") <= last_batch)
    if buckets is not None:
        rows = rows.filter(F.col("bucket").isin(buckets))
    replaced = rows.filter("replaces").groupBy("id").agg(F.max("batch").alias("replaced_in"))
    return rows.join(replaced, "id", "left").filter("replaced_in is null or batch = replaced_in")


def stored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the initial store, for joins by shuffle: broadcast, all of them would pass
    the driver in every batch."""
    ids = read_table(spark, data_dir, "seen_store").select("id").filter(F.col("id").isNotNull()).distinct()
    return ids.hint("shuffle_hash")


def start(spark: SparkSession, data_dir: str, source: str, out_dir: str, checkpoint: str, max_files: int = 1):
    schema = read_table(spark, data_dir, "feed_drops").schema
    geocode = geocode_lookup(read_table(spark, data_dir, "geocode_cache"))
    stored = stored_ids(spark, data_dir)

    store = os.path.join(out_dir, "store")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = normalise_events(explode_drops(batch), geocode).filter("resolved").join(stored, "id", "left_anti")
        earliest = materialise(earliest_per_id(rows.select(*STORE_COLUMNS, "landed_at")).withColumn(
            "bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")))
        if newest_batch(spark, store) is None:
            fresh = earliest.withColumn("replaces", F.lit(False))
        else:
            touched = [r["bucket"] for r in earliest.select("bucket").distinct().collect()]
            held = _held(spark, store, batch_id - 1, touched).select("id", F.struct(*OCCURRENCE).alias("held")).hint("shuffle_hash")
            fresh = (earliest.join(held, "id", "left").filter(F.col("held").isNull() | (F.struct(*OCCURRENCE) < F.col("held")))
                     .withColumn("replaces", F.col("held").isNotNull()).drop("held"))
        fresh.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(batch_path(store, batch_id))

    q = (file_stream(spark, source, schema, max_files).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return q


def current_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows stored by all batches so far, one per id."""
    store = os.path.join(out_dir, "store")
    newest = newest_batch(spark, store)
    held = spark.createDataFrame([], STORE_SCHEMA) if newest is None else _held(spark, store, newest)
    return held.select(*STORE_COLUMNS)


def stream_seen_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream feed_drops into the seen-events store; returns the rows it holds
    beyond the initial store, one per id."""
    out, ckpt = job_dirs(spark, "stream_seen", out_dir, data_dir)
    run_available(start(spark, data_dir, f"{data_dir.rstrip('/')}/feed_drops.parquet", out, ckpt))
    return current_store(spark, out)
