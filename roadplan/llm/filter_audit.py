"""What each of several filters removes, in every order in which they could run.

A document's failures form a bit mask, and counts of documents by mask are enough for
every order. Only the filter for repeated texts looks at other documents: a
counting Bloom filter over all texts clears those that are surely unique, and
only the rest is shuffled to be compared as whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplan.llm.text import per_text
from roadplan.session import materialise

CELLS_PER_TEXT = 16
MAX_CELLS = 1 << 28  # 32 MB; beyond 17 million texts the filter only clears fewer
HASHES = 3
FILTERS = "ABCDE"

_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a character
_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
_NOT_SYMBOLS = bytes(c for c in range(256) if c not in b"#$%&*|")


def text_failures(text: bytes) -> int:
    """Bits of the filters that a text fails by itself: A under 50 words, B under 65 %
    distinct words, C over 5 % capitals, D any of #$%&*|."""
    words = text.split()
    capitals = len(text.translate(None, _NOT_UPPER))
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * capitals > 5 * len(text.translate(None, _CONTINUATION))) << 2
        | (len(text.translate(None, _NOT_SYMBOLS)) > 0) << 3)


def possible_repeats(hashes: DataFrame, column: str, max_cells: int = MAX_CELLS):
    """A function from a Column of hashes to a boolean Column: false only for hashes
    that `hashes` has once. Every hash counts in a few cells; partitions count
    their own rows first, and the sums are merged. A hash with a cell of its own is unique."""
    cells = min(max_cells, max(64, CELLS_PER_TEXT * hashes.count()))

    def places(hashed: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(hashed, F.lit(i)), F.lit(cells)) for i in range(HASHES)])

    shared = (
        hashes.select(F.explode(F.array_distinct(places(F.col(column)))).alias("cell"))
        .groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .groupBy(F.expr("cell div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(cells // 64 + 1, np.uint64)
    table[shared.column(0).to_numpy()] = shared.column(1).to_numpy().astype(np.int64).view(np.uint64)
    sketch = hashes.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def repeated(at: pa.Array) -> pa.Array:
        at = at.flatten().to_numpy(zero_copy_only=False).reshape(-1, HASHES)
        return pa.array((sketch.value[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).all(axis=1))

    return lambda hashed: repeated(places(hashed))


def with_failures(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` without `text`, with `failures`: the bits of `text_failures`, and the
    fifth for texts that a document with a smaller key has too. Null texts are
    empty; rows without a key are never repeats."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rest = [c for c in docs.columns if c not in (text, "failures")]
    own = materialise(docs.select(
        *rest, per_text("failures int", lambda t: (text_failures(t),))(text)["failures"].alias("failures"),
        F.xxhash64(whole).alias("__hash")))
    possible = possible_repeats(own.select("__hash"), "__hash")
    # Copies meet in their own partition first, so a text with very many is no heavy group.
    first = (
        docs.select(F.col(key), whole.alias("whole")).filter(possible(F.xxhash64("whole")))
        .groupBy("whole").agg(F.min(key).alias("__first"))
        .select("__first", F.xxhash64("whole").alias("__of"), F.lit(True).alias("__is_first"))
    )
    marked = own.withColumn("__possible", possible(F.col("__hash")) & F.col(key).isNotNull())
    alone = marked.filter("not __possible").select(*rest, "failures")
    copies = marked.filter("__possible").join(first, (F.col(key) == F.col("__first")) & (F.col("__hash") == F.col("__of")), "left")
    return alone.unionByName(copies.select(
        *rest, (F.col("failures") + F.when(F.col("__is_first"), 0).otherwise(16)).alias("failures")))


def _all_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of every order for each part, from its counts by mask: documents, good
    and toxic ones."""
    orders = list(permutations(range(len(FILTERS))))
    masks = np.arange(1 << len(FILTERS))
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            table = np.zeros((len(masks), 3), np.int64)
            for c in counts:
                table[c["failures"]] += [c["n"], c["good"], c["toxic"]]
            rows, shapley = [], [0] * len(FILTERS)
            for order in orders:
                gone = np.zeros(len(masks), bool)
                for step, f in enumerate(order, 1):
                    fails = (masks >> f & 1).astype(bool)
                    removed = table[fails & ~gone].sum(axis=0).tolist()
                    again = int(table[fails & gone, 0].sum())
                    gone |= fails
                    shapley[f] += removed[0]
                    rows.append(("".join(FILTERS[i] for i in order), step, int(table[~gone, 0].sum()), removed[0], again,
                                 int(table[1 << f, 0]), removed[1], removed[2], f))
            names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
            columns = [[part] * len(rows), *map(list, zip(*rows))]
            columns[-1] = [shapley[f] for f in columns[-1]]
            kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", *names, "shapley"])


def filter_interactions(failures: DataFrame, part: str = "source", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """For every part of the documents, every order of the filters and every step:
    documents `kept` after it, `removed` by it, `redundant` (fail it but are gone),
    `unique_fails` (fail nothing else), `good_lost` and `toxic_lost` among the
    removed, and `shapley`, what the step's filter removes summed over all orders.
    `failures` has the bit mask `failures` and booleans `good` and `toxic`; null
    parts are empty strings. Without documents there are no parts."""
    counts = (
        failures.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "failures")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))
        .groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("counts"))
    )
    return counts.mapInArrow(
        _all_orders, "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long")
