"""Near duplicates by SimHash fingerprints and vantage-point trees.

Copies collapse first: only distinct fingerprints are compared. A tree of vantage
points, fitted on a bounded sample, deals them into shards by Hamming distance.
By the triangle inequality two linked fingerprints lie within `bits` of each
other as seen from any vantage point, so a fingerprint goes to both sides of a
cut only where it lies just inside the cut; every linked pair meets in a shard.
Shards are cut on in the same way and compared exactly. A shard reports each
linked group as a star, never as all its pairs, and the stars of all shards are
contracted to components by joins."""

from __future__ import annotations

import math
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplan.llm.text import per_text
from roadplan.operators.components import components
from roadplan.session import materialise, stored

SEED = 42
HASHES_AT_ONCE = 1 << 18
SHARD_SIZE = 4096  # distinct fingerprints a shard should have
SAMPLE_PER_SHARD = 32
MAX_DEPTH = 16  # at most 65,536 shards and 2 million sampled fingerprints, 16 MB
COMPARED_AT_ONCE = 512


def simhash(text: bytes, width: int) -> int:
    """Fingerprint of a text's shingles of `width` words, as a signed 64-bit number:
    a bit is set if more than half of the shingles' hashes have it. Fewer words are
    one shingle; a text without words has fingerprint zero."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(min(width, len(found))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    counts, n = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


class Cut(NamedTuple):
    point: np.uint64
    radius: int  # fingerprints nearer than this are inside


def best_cut(points: np.ndarray, bits: int) -> Cut:
    """Of some vantage points and radii that leave at least two fifths of the
    points on either side, the ones with the fewest points just inside the cut."""
    best, fewest = Cut(points[0], 1), math.inf
    for point in points[:: max(1, len(points) // 12)]:
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ point), minlength=65))
        for radius in range(1, 65):
            inside = upto[radius - 1]
            if 2 * len(points) <= 5 * inside <= 3 * len(points):
                doubled = inside - (upto[radius - 1 - bits] if radius > bits else 0)
                if doubled < fewest:
                    best, fewest = Cut(point, radius), doubled
    return best


def sides(points: np.ndarray, cut: Cut, bits: int) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(points ^ cut.point)
    return points[distance < cut.radius], points[distance.astype(int) >= cut.radius - bits]


def grow_tree(sample: np.ndarray, depth: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a full tree of cuts; node n has its inner side at
    2n + 1 and its outer side at 2n + 2."""
    points, radii, parts = np.zeros(2**depth - 1, np.uint64), np.ones(2**depth - 1, np.int64), [sample]
    for node in range(2**depth - 1):
        part = parts[node]
        if len(part):
            cut = best_cut(part, bits)
            points[node], radii[node] = cut
            inside = np.bitwise_count(part ^ cut.point) < cut.radius
            parts += [part[inside], part[~inside]]
        else:
            parts += [part, part]
        parts[node] = None
    return points, radii


def deal(prints: np.ndarray, tree: tuple[np.ndarray, np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints with the shard of each, some in several shards."""
    points, radii = tree
    node, depth = np.zeros(len(prints), np.int64), int(math.log2(len(points) + 1))
    for _ in range(depth):
        distance = np.bitwise_count(prints ^ points[node]).astype(np.int64)
        inside = distance < radii[node]
        both = inside & (distance >= radii[node] - bits)
        prints, node = np.concatenate([prints, prints[both]]), np.concatenate([2 * node + 2 - inside, 2 * node[both] + 2])
    return prints, node


def stars(points: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Members and heads of the linked groups among distinct fingerprints. Groups may
    come in several stars where a cut went through them; these share a member."""
    if len(points) > COMPARED_AT_ONCE:
        inner, outer = sides(points, best_cut(points, bits), bits)
        if max(len(inner), len(outer)) <= 0.9 * len(points):
            return stars(inner, bits) + stars(outer, bits)
    linked = np.zeros(len(points), bool)
    for i in range(0, len(points), COMPARED_AT_ONCE):
        linked[i:i + COMPARED_AT_ONCE] = _near(points[i:i + COMPARED_AT_ONCE], points, bits).sum(axis=1) > 1
    rest, found = points[linked], []
    while len(rest):  # spread out from one fingerprint until its group is complete
        head, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            reached = np.zeros(len(rest), bool)
            for i in range(0, len(front), COMPARED_AT_ONCE):
                reached |= _near(front[i:i + COMPARED_AT_ONCE], rest, bits).any(axis=0)
            front, rest = rest[reached], rest[~reached]
            found.append((front, np.full(len(front), head)))
    return found


def _near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a[:, None] ^ b[None, :]) <= bits


def linked_prints(prints: DataFrame, bits: int) -> DataFrame:
    """Links `a`, `b` that connect all distinct `fingerprint`s that differ in at most
    `bits` bits, directly or over others."""
    n = prints.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, n) / SHARD_SIZE))))
    share = min(1.0, 2**depth * SAMPLE_PER_SHARD / max(1, n))
    sampled = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < share * (1 << 20)) if depth else prints.limit(0)
    sample = np.sort(sampled.toArrow().column(0).to_numpy()).view(np.uint64)
    tree = prints.sparkSession.sparkContext.broadcast(grow_tree(np.random.default_rng(0).permutation(sample), depth, bits))

    def into_shards(batches):
        for batch in batches:
            dealt, shard = deal(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), tree.value, bits)
            yield pa.RecordBatch.from_arrays([pa.array(dealt.view(np.int64)), pa.array(shard)], names=["fingerprint", "shard"])

    def within_shard(shard: pa.Table) -> pa.Table:
        found = stars(shard.column("fingerprint").to_numpy().view(np.uint64), bits)
        none = np.zeros(0, np.uint64)
        members, heads = (np.concatenate([none, *side]).view(np.int64) for side in (zip(*found) if found else ((), ())))
        return pa.table({"a": members, "b": heads})

    return (
        prints.select("fingerprint").mapInArrow(into_shards, "fingerprint long, shard long")
        .groupBy("shard").applyInArrow(within_shard, "a long, b long")
    )


def first_of_each(prints: DataFrame, first: Column, bits: int) -> DataFrame:
    """For every distinct `fingerprint` the smallest `first` among all rows that its
    component has."""
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    names = components(linked_prints(distinct.select("fingerprint"), bits))
    named = distinct.join(names, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("name", "fingerprint").alias("name"))
    return named.join(named.groupBy("name").agg(F.min("first").alias("of_all")), "name").select(
        F.col("fingerprint"), F.col("of_all").alias("first"))


def fingerprint(width: int, text: str = "text") -> Column:
    return per_text("bits long", lambda t: (simhash(t, width),))(text)["bits"]


def near_duplicate_groups(docs: DataFrame, width: int, bits: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (`key`, `fingerprint`, `component_id`) per document. Documents are linked
    if their fingerprints differ in at most `bits` bits; `component_id` is the
    smallest key reachable over links. Texts without words have fingerprint zero and
    are linked like any other; null keys never name a component unless all are null."""
    prints = materialise(docs.select(F.col(key), fingerprint(width, text).alias("fingerprint")))
    return prints.join(first_of_each(prints, F.col(key), bits).withColumnRenamed("first", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, width: int, bits: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with one document of each component: the one with the smallest key, of
    rows that share it any one; null keys come last."""
    marked = stored(docs.withColumns({
        "__print": fingerprint(width, text), "__row": F.monotonically_increasing_id()}), "fingerprints")
    prints = marked.select(F.col("__print").alias("fingerprint"), F.struct(F.col(key).isNull(), F.col(key), "__row").alias("place"))
    staying = first_of_each(prints, F.col("place"), bits)
    dropped = prints.join(staying, "fingerprint").filter("place <> first").select(F.col("place")["__row"].alias("__row"))
    return marked.join(dropped, "__row", "left_anti").select(*docs.columns)
