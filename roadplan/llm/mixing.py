"""Mixing document sources to target weights without sorting documents.

Every document has a stable hash. Sizes are summed by source and by the hash's
leading bits; the running sum over these few buckets shows in which bucket the
source's budget ends, and only that bucket is summed again by the next bits.
The hash reached is the source's threshold: documents below it are taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplan.llm.joins import join_narrow
from roadplan.operators.numbering import number_within_groups
from roadplan.session import materialise

LEVEL_BITS = 12
HASH_BITS = 60  # five levels


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """One row per source (`source`, `source_size`, `target`).

    `sizes` has `source` and `size`. Sources in code point order, null last, get
    the `weights` in turn and share `share` times the sum of all sizes. A target
    stops at `most` times its source's size; what is over is shared by weight
    among the others, until none is above."""
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_within_groups(totals.withColumn("all", F.lit(1)), ["all"], ["source"], "source", "place")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    sources = materialise(numbered.select("source", "source_size", turn.alias("weight")))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    full = F.lit(False)
    capped = -1
    rate = 0.0
    while True:
        state = sources.agg(
            F.count_if(full).alias("n"),
            F.coalesce(F.sum(F.when(full, most * F.col("source_size"))), F.lit(0.0)).alias("spent"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("weight")).first()
        if state["n"] == capped or not state["weight"]:
            break
        # The rate only rises, so a source that is full stays full.
        capped, rate = state["n"], (budget - state["spent"]) / state["weight"]
        full = F.col("weight") * rate > most * F.col("source_size")
    target = F.least(F.col("weight") * rate, most * F.col("source_size"))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """One row per source (`source`, `threshold`): rows of `sizes` (`source`, `hash`,
    `size`) with a hash below it sum up to the source's `budget` as closely as
    whole hash values allow."""
    open_buckets = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("threshold"))
    for done in range(0, HASH_BITS, LEVEL_BITS):
        rest = HASH_BITS - done - LEVEL_BITS
        inside = join_narrow(sizes, open_buckets, ["source"], F.col("hash")).filter(
            F.shiftright("hash", rest + LEVEL_BITS) == F.shiftright("threshold", rest + LEVEL_BITS))
        buckets = inside.groupBy("source", F.shiftright("hash", rest).alias("bucket")).agg(
            F.sum("size").alias("size"), F.first("left").alias("left"))
        upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        summed = buckets.withColumn("upto", F.sum("size").over(upto))
        last = rest == 0
        # The first bucket that ends beyond the budget is the boundary. At the last
        # level it is one hash value, taken if more than half of it fits.
        fits = F.col("upto") - (F.col("size") / 2 if last else F.lit(0)) <= F.col("left")
        open_buckets = materialise(
            summed.groupBy("source").agg(
                F.min(F.when(~fits, F.col("bucket"))).alias("boundary"), F.max("bucket").alias("top"),
                F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("taken"), F.first("left").alias("left"))
            .select("source", (F.col("left") - F.col("taken")).alias("left"),
                    F.shiftleft(F.coalesce("boundary", F.col("top") + 1), rest).alias("threshold")))
    return open_buckets.select("source", "threshold")


def with_mix(docs: DataFrame, size: Column, weights: list[int], share: float, most: int,
             source: str = "source", key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """`docs` with `size`, `source_size`, the source's `target` and `times`, how
    often the mix repeats the document (0 to `most`).

    A source whose target is at least its size is taken whole as often as it fits;
    the rest of the target is met with documents below a hash threshold. The hash
    depends on the `key` columns alone: reruns agree, a larger budget keeps what a
    smaller one took, and rows equal in all of them share their fate."""
    hashed = F.shiftrightunsigned(F.xxhash64(*key), 64 - HASH_BITS)
    sizes = materialise(docs.select(F.col(source).alias("source"), hashed.alias("hash"), size.cast("long").alias("size")))
    targets = materialise(source_targets(sizes, weights, share, most))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", F.least(whole, F.lit(most)).cast("int"))
    cuts = hash_thresholds(sizes, plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")))
    plan = materialise(plan.join(cuts.withColumnRenamed("source", "__cut"), F.col("source").eqNullSafe(F.col("__cut")), "left").select(
        F.col("source").alias("__source"), "source_size", "target", F.col("whole").alias("__whole"), F.col("threshold").alias("__threshold")))
    mixed = docs.drop("source_size", "target", "times").withColumns(
        {"size": size.cast("long"), "__hash": hashed, "__source": F.col(source)})
    extra = (F.col("__hash") < F.col("__threshold")) & (F.col("__whole") < most)
    return (
        join_narrow(mixed, plan, ["__source"], F.col("__hash"))
        .withColumn("times", F.col("__whole") + F.when(extra, 1).otherwise(0))
        .drop("__source", "__hash", "__whole", "__threshold")
    )
