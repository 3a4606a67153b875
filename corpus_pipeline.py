"""From raw documents to training shards.

`STAGES` are applied in turn; each reads what the one before has written. All but
the last return the columns of `documents`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplan.llm import decontaminate, jobs, mixing, quality, sharding, simhash
from roadplan.session import stored
from roadplan.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that fail the quality rules or are mostly boilerplate."""
    model = quality.train_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.with_quality(docs, model).filter("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.without_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.LINKED_BITS)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold a passage of a benchmark item."""
    found = decontaminate.with_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), jobs.BENCHMARK_WINDOW)
    return found.filter(F.size("passages") == 0).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources near their target weights: a document comes as often as the mix takes it."""
    mixed = mixing.with_mix(docs, jobs.word_count(), jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_REPEATS)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("times")))
    return mixed.withColumn("__copy", copies).select(*docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With the training shard of every document and its place there."""
    return sharding.with_shards(docs, jobs.SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents` of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
