"""Historical analogs: for each query incident, the k most similar strictly
earlier incidents of a pool, and a similarity-weighted outcome summary.

similarity = 3 [same cause] + 1 [same closure flag] + 1.5 [same corridor,
null equal to null] + 2.5 exp(-d^2/8) + 1.5 exp(-e^2/32) + 1 [same weekday],
d the great-circle km between the start points (term 0 when either lacks
coordinates), e the circular UTC hour difference. Maximum 10.5. Ties are
ordered by similarity rounded to 9 decimals (desc), start (desc), row_key.

Exact top-k without comparing every pair: the search asks for all candidates
above a similarity threshold, and lowers it round by round. A candidate above the
threshold may differ from the query in a few categories only, and the rest of
its loss bounds how far away it lies; so each allowed set of differing
categories is an equi-join on the others, on a distance grid and on blocks of hours.
Candidates that no open query asks for stay out of it. The rows that meet there are
compared as arrays, and only the best k of each query leave the task: pairs are neither
shuffled nor written. A query with k candidates above the threshold is final.

Where distance plays no part, because a query lacks coordinates or a candidate is far
away, similarity depends on the categories and the hour alone. Of every such class
the k latest earlier candidates are enough, and they are looked up by their
place in the class' timeline instead of being compared.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, EARTH_RADIUS_KM, PlanConfig
from roadplan.functions.geo import haversine_km
from roadplan.operators.numbering import number_within_groups
from roadplan.operators.proximity import BLOCK_ROWS, PAIRS_AT_ONCE, PARTS, _grid, _in_blocks, _known, unit_vectors
from roadplan.session import checkpoint_dir, materialise

MAX_SIM = 10.5
LOCATION = 2.5  # lost by a candidate far away or without coordinates
CATEGORIES = {"event_cause": 3.0, "closure": 1.0, "corridor_key": 1.5, "dow": 1.0}  # lost where they differ
THRESHOLDS = (9.5, 8.2, 7.0, 5.0)
COARSE_POOL = 50_000  # candidates up to which these steps are enough
SAME_HOUR = 1.5
ROUNDING = 1e-8  # similarities are rounded to 9 decimals: stay clear of a threshold by this
BROADCAST_KEYS = 2_000_000  # asked for by open queries, as hashes that every task may hold, some 100 MB


def _far_km() -> float:
    """Distance from which the location term no longer changes a similarity that is
    rounded to 9 decimals, whatever the hour."""
    parts = [SAME_HOUR * math.exp(-e**2 / 32) * 1e9 % 1 for e in range(13)]
    room = min(abs(part - 0.5) for part in parts) / 2 * 1e-9
    return math.sqrt(-8 * math.log(room / LOCATION))


FAR_KM = _far_km()
HOUR_BLOCKS = {0: 1, 1: 3, 2: 6, 3: 8}  # length by the hours in reach, which then lie in two blocks at most

ANALOG_COLUMNS = ["row_key", "estimate", "spread", "support", "analog_ids"]


def thresholds_for(candidates: int) -> tuple[float, ...]:
    """Falling thresholds for a pool of so many candidates. In a large one the first step
    settles crowded places within a short distance, the shorter the more candidates there are."""
    if candidates <= COARSE_POOL:
        return THRESHOLDS
    return (MAX_SIM - 0.1 * COARSE_POOL / candidates, *THRESHOLDS)


def hours_apart(loss: float) -> int:
    """Greatest difference in hours that loses less than `loss`; -1 if none does."""
    return max((e for e in range(13) if SAME_HOUR * (1 - math.exp(-e**2 / 32)) < loss), default=-1)


def differing_categories(threshold: float) -> list[tuple[tuple[str, ...], float | None, int]]:
    """Sets of categories in which a candidate above `threshold` may differ from the
    query, each with the greatest distance in km (None: any at which distance counts)
    and the greatest difference in hours."""
    out = []
    for n in range(len(CATEGORIES) + 1):
        for differing in combinations(CATEGORIES, n):
            left = MAX_SIM - threshold - sum(CATEGORIES[c] for c in differing)
            if left > ROUNDING / 10:
                km = None if left >= LOCATION else math.sqrt(-8 * math.log(1 - left / LOCATION))
                out.append((differing, km, hours_apart(left)))
    return out


def _prepare(df: DataFrame, prefix: str, extra: list[str], extras: list[str] | None = None) -> DataFrame:
    """Comparable attributes of an incident; corridor_key makes null corridors
    equal to each other in equi-joins. Queries may carry `cutoff`: candidates
    must also start before it (e.g. the first day of a walk-forward fold)."""
    if prefix == "q_":
        cutoff = F.col("cutoff") if "cutoff" in df.columns else F.col("start_dt")
        extra_cols = [F.least(cutoff, F.col("start_dt")).alias("q_cutoff")]
    else:
        extra_cols = []
    return df.select(
        *extra_cols,
        F.col("row_key").alias(f"{prefix}rk"),
        F.col("start_dt").alias(f"{prefix}start"),
        F.col("event_cause").alias(f"{prefix}event_cause"),
        F.coalesce(F.col("requires_road_closure"), F.lit(False)).alias(f"{prefix}closure"),
        F.coalesce(F.concat(F.lit("c:"), F.col("corridor")), F.lit("null")).alias(f"{prefix}corridor_key"),
        F.weekday("start_dt").alias(f"{prefix}dow"),
        F.hour("start_dt").alias(f"{prefix}hour"),
        F.col("lat").alias(f"{prefix}lat"),
        F.col("lon").alias(f"{prefix}lon"),
        *[F.col(c).alias(f"{prefix}{c}") for c in extra],
        *[F.col(c).alias(f"{prefix}x_{c}") for c in (extras or [])],
    )


def _same(a: str) -> Column:
    return F.col(f"q_{a}") == F.col(f"c_{a}")


def _hours_between() -> Column:
    dh = F.abs(F.col("q_hour") - F.col("c_hour"))
    return F.least(dh, 24 - dh)


def similarity() -> Column:
    same = _same
    d = haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("c_lat"), F.col("c_lon"))
    loc = F.coalesce(2.5 * F.exp(-F.pow(d, 2) / 8), F.lit(0.0))
    e = _hours_between().cast("double")
    return (
        3 * same("event_cause").cast("int")
        + 1 * same("closure").cast("int")
        + 1.5 * same("corridor_key").cast("int")
        + loc
        + 1.5 * F.exp(-F.pow(e, 2) / 32)
        + 1 * same("dow").cast("int")
    )


def _scored(pairs: DataFrame, threshold: float | None) -> DataFrame:
    """q_id, c_id and sim_r of the pairs above `threshold` whose candidate is early enough."""
    pairs = pairs.filter(F.col("c_start") < F.col("q_cutoff")).select("q_id", "c_id", F.round(similarity(), 9).alias("sim_r"))
    return pairs if threshold is None else pairs.filter(F.col("sim_r") > threshold + ROUNDING)


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The best `k` candidates of each query, each once. Ids of candidates rise from the latest to the first."""
    w = Window.partitionBy("q_id").orderBy(F.col("sim_r").desc(), "c_id")
    pairs = pairs.repartition("q_id").groupBy("q_id", "c_id").agg(F.max("sim_r").alias("sim_r"))
    return pairs.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k)


def _shared(prefix: str, differing: tuple[str, ...]) -> Column:
    """Values in which both sides agree if they differ in `differing` at most."""
    return F.array(*[F.col(prefix + c).cast("string") for c in CATEGORIES if c not in differing]).cast("array<string>")


def _code(differs) -> Column | int:
    """A set of categories as a number."""
    return reduce(add, [differs(c) * 2**n for n, c in enumerate(CATEGORIES)])


def _keyed(df: DataFrame, prefix: str, threshold: float) -> DataFrame:
    """`df` once for each set of differing categories, with the values it must share
    with its partners: the other categories, a grid cell and a block of hours (queries once
    for each cell and block in reach).

    The sets are data, not code: Spark compiles the same stage once for all thresholds."""
    sets = F.array(*[
        F.struct(F.lit(_code(lambda c: int(c in differing))).alias("differing"), F.lit(float(km or FAR_KM)).alias("km"),
                 F.lit(hours).alias("hours"), F.lit(HOUR_BLOCKS.get(hours, 24)).alias("block"))
        for differing, km, hours in differing_categories(threshold)])
    df = df.filter(F.col(f"{prefix}lat").isNotNull() & F.col(f"{prefix}lon").isNotNull()).select("*", F.inline(sets))
    same = [F.when(F.col("differing").bitwiseAND(2**n) == 0, F.col(prefix + c)) for n, c in enumerate(CATEGORIES)]

    def block(hour: Column) -> Column:
        return _known(F.floor(F.pmod(hour, F.lit(24)) / F.col("block")))

    hour, reach = F.col(f"{prefix}hour"), F.col("hours")
    at = F.explode(F.array_distinct(F.array(block(hour - reach), block(hour + reach)))) if prefix == "q_" else block(hour)
    return _grid(df.withColumns({"same": F.xxhash64(*same), "at": at}), prefix, F.col("km")).drop("km", "block")


def _asked_for(rows: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` without most of those whose `keys` are not in `asked`, dropped where they are
    before anything is shuffled. If very many keys are asked for, all rows stay."""
    wanted = materialise(asked.select(F.xxhash64(*keys).alias("__wanted")).distinct())
    if wanted.count() > BROADCAST_KEYS:
        return rows
    return rows.join(F.broadcast(wanted), F.xxhash64(*[rows[k] for k in keys]) == F.col("__wanted"), "left_semi")


def _points(rows: pa.Table, time: str) -> dict[str, np.ndarray]:
    """Columns of one side by group, with the start point as a unit vector."""
    rows = rows.sort_by([("group", "ascending"), ("id", "ascending")])
    out = {c: rows[c].to_numpy() for c in ("group", "id", "hour", time)}
    return out | {"at": unit_vectors(rows["lat"], rows["lon"])}


def _best_of_groups(threshold: float, k: int):
    """Compares queries with the candidates of their groups, many at a time, and keeps the
    best `k` above `threshold` of each query and group."""
    apart = np.abs(np.subtract.outer(np.arange(24), np.arange(24)))
    same_hour = SAME_HOUR * np.exp(-np.minimum(apart, 24 - apart) ** 2 / 32)

    def best(asked: pa.Table, offered: pa.Table) -> pa.Table:
        q, c = _points(asked, "cutoff"), _points(offered, "start")
        shared = asked.sort_by([("group", "ascending"), ("id", "ascending")])["shared"].to_numpy()
        groups, first = np.unique(q["group"], return_index=True)
        ends = np.append(first[1:], len(q["group"]))
        found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
        for lo, hi, c_lo, c_hi in zip(first, ends, *(np.searchsorted(c["group"], groups, side) for side in ("left", "right"))):
            step = max(1, PAIRS_AT_ONCE // max(1, c_hi - c_lo))
            for at in range(lo, hi if c_hi > c_lo else lo, step):
                rows, cols = slice(at, min(at + step, hi)), slice(c_lo, c_hi)
                # haversine: a quarter of the squared chord; its arc squared as a series, exact where it counts
                a = sum(np.subtract.outer(x[rows], y[cols]) ** 2 for x, y in zip(q["at"], c["at"])) / 4
                sim = LOCATION * np.exp(-EARTH_RADIUS_KM**2 / 2 * a * (1 + a / 3))
                sim += same_hour[q["hour"][rows]][:, c["hour"][cols]] + shared[rows, None]
                sim[c["start"][cols] >= q["cutoff"][rows, None]] = 0
                least = threshold + ROUNDING
                if sim.shape[1] > k:  # ties stay in
                    least = np.maximum(least, np.partition(sim, -k, axis=1)[:, -k, None] - ROUNDING)
                i, j = np.nonzero(sim > least)
                value = np.round(sim[i, j], 9)
                order = np.lexsort((j, -value, i))
                i, j, value = i[order], j[order], value[order]
                top = np.arange(len(i)) - np.searchsorted(i, i) < k
                found.append((q["id"][rows][i[top]], c["id"][cols][j[top]], value[top]))
        return pa.table(dict(zip(("q_id", "c_id", "sim_r"), map(np.concatenate, zip(*found)))))

    return best


def _near_above(q: DataFrame, c: DataFrame, threshold: float, k: int) -> DataFrame:
    """The best `k` candidates above `threshold` that are not far away: q_id, c_id, sim_r.

    Each group of rows that may differ in the same categories is compared on its own. A
    candidate that agrees in one of these all the same scores less there than in the group
    that asks for it, so the greatest value counts. Large groups are compared in blocks."""
    keys = ["differing", "same", "at", "band", "lon_idx"]
    asked = _keyed(q, "q_", threshold)
    offered = _asked_for(_keyed(c, "c_", threshold), asked, keys)
    busy = materialise(offered.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("d_blocks")).filter("d_blocks > 1"))
    if not busy.isEmpty():
        asked, offered = _in_blocks(asked, offered.withColumnRenamed("c_rk", "d_rk"), busy, keys)
        keys += ["q_block", "d_block"]
    lost = F.array(*[F.lit(sum(loss for n, loss in enumerate(CATEGORIES.values()) if code >> n & 1)) for code in range(2 ** len(CATEGORIES))])
    partitions = int(q.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def side(rows: DataFrame, prefix: str, time: str, *more: Column) -> DataFrame:
        return rows.select(
            F.xxhash64(*keys).alias("group"), *[F.col(prefix + x).alias(x) for x in ("id", "lat", "lon", "hour")],
            F.unix_micros(prefix + time).alias(time), *more,
        ).groupBy(F.pmod("group", F.lit(PARTS * partitions)).alias("part"))

    shared = (F.lit(sum(CATEGORIES.values())) - F.get(lost, F.col("differing"))).alias("shared")
    return side(asked, "q_", "cutoff", shared).cogroup(side(offered, "c_", "start")).applyInArrow(
        _best_of_groups(threshold, k), "q_id long, c_id long, sim_r double")


def _pairs_around(q: DataFrame, c: DataFrame) -> DataFrame:
    """Every query with every candidate that is not far away."""
    return _grid(q, "q_", FAR_KM).join(_grid(c, "c_", FAR_KM), ["band", "lon_idx"]).drop("band", "lon_idx")


def _latest_before(q: DataFrame, c: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Every query with the `k` latest candidates of the same `keys` that start before
    its cutoff. Both sides are numbered by time within their keys; a query's place
    among the candidates is its place among all rows less that among the queries."""
    def numbered(df: DataFrame, out: str) -> DataFrame:
        return number_within_groups(df, keys, ["at", "is_candidate", F.col("rk").desc()], "rk", out)

    queries = q.select(*keys, F.col("q_cutoff").alias("at"), F.lit(0).alias("is_candidate"), F.col("q_rk").alias("rk"))
    pool = c.select(*keys, F.col("c_start").alias("at"), F.lit(1).alias("is_candidate"), F.col("c_rk").alias("rk"))
    place = numbered(queries.unionByName(pool), "of_all").filter("is_candidate = 0").join(
        numbered(queries, "of_queries").drop("at", "is_candidate"), [*keys, "rk"])
    wanted = place.select(
        *keys, F.col("rk").alias("q_rk"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("back"),
        (F.col("of_all") - F.col("of_queries")).alias("before")).withColumn("place", F.col("before") - F.col("back"))
    found = wanted.filter("place > 0").join(numbered(pool, "place").drop("at", "is_candidate"), [*keys, "place"])
    return found.select("q_rk", F.col("rk").alias("c_rk"))


def _classes_above(threshold: float) -> list[tuple[tuple[str, ...], int]]:
    """Sets of categories in which a candidate above `threshold` may differ if distance
    adds nothing, each with the greatest difference in hours."""
    out = []
    for n in range(len(CATEGORIES) + 1):
        for differing in combinations(CATEGORIES, n):
            left = MAX_SIM - LOCATION - threshold - sum(CATEGORIES[c] for c in differing)
            if hours_apart(left) >= 0:
                out.append((differing, hours_apart(left)))
    return out


def _pairs_of_classes(q: DataFrame, c: DataFrame, threshold: float, k: int) -> DataFrame:
    """Every query with the latest earlier candidates of each class. Among them are all
    above `threshold` that can be one of the `k` best without being near."""
    def classes(df: DataFrame, prefix: str, hours) -> DataFrame:
        share = F.array(*[
            F.struct(F.lit(n).alias("differing"), _shared(prefix, differing).alias("same"), hours(most).alias("hours"))
            for n, (differing, most) in enumerate(_classes_above(threshold))])
        return df.withColumn("share", F.explode(share)).select(
            "*", "share.differing", "share.same", F.explode("share.hours").alias("hour"))

    keys = ["differing", "same", "hour"]
    around = classes(q, "q_", lambda most: F.array_distinct(F.transform(
        F.sequence(F.lit(-most), F.lit(most)), lambda e: F.pmod(F.col("q_hour") + e, F.lit(24)))))
    asked = materialise(around.select(*keys, "q_cutoff", "q_rk"))
    pool = classes(c, "c_", lambda most: F.array("c_hour")).select(*keys, "c_start", "c_rk")
    found = _latest_before(asked, materialise(_asked_for(pool, asked, keys)), keys, k)
    return found.distinct().join(q, "q_rk").join(c, "c_rk")


def search(queries: DataFrame, pool: DataFrame, cfg: PlanConfig = DEFAULT,
           thresholds: tuple[float, ...] | None = None, pool_extras: list[str] | None = None) -> DataFrame:
    """Top-k analogs per query: q_rk, q_event_cause, pos (1..k), c_rk,
    c_start, c_event_cause, sim, sim_r and c_x_<name> for each pool extra.

    queries: row_key, start_dt, event_cause, requires_road_closure, corridor,
    lat, lon (optionally cutoff). pool: the same plus the extras (y at least,
    the outcome the summary averages)."""
    k = cfg.analog_k
    pool_extras = pool_extras or ["y"]
    checkpoint_dir(queries.sparkSession)
    # Each round reads the queries that the one before left open; checkpoints keep
    # the plans (and recomputation after a lost executor) round-sized.
    asked = remaining = materialise(_prepare(queries, "q_", []).withColumn("q_id", F.monotonically_increasing_id()))
    latest_first = [F.col("c_start").desc(), F.col("c_rk").asc()]
    partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pool = materialise(
        _prepare(pool, "c_", [], extras=pool_extras).repartitionByRange(partitions, *latest_first)
        .sortWithinPartitions(*latest_first).withColumn("c_id", F.monotonically_increasing_id()))
    c = pool.drop(*[f"c_x_{c}" for c in pool_extras])  # looked up for the analogs found
    found = []
    for threshold in (*(thresholds or thresholds_for(pool.count())), None):
        top = _scored(_pairs_around(remaining, c), None) if threshold is None else _near_above(remaining, c, threshold, k)
        if threshold is None or threshold < MAX_SIM - LOCATION:
            top = top.unionByName(_scored(_pairs_of_classes(remaining, c, threshold or -1.0, k), threshold))
        top = materialise(_ranked(top, k))
        if threshold is None:  # all candidates that matter were there
            found.append(top)
            break
        final = top.filter(F.col("pos") == k).select("q_id")
        found.append(top.join(final, "q_id", "left_semi"))
        remaining = materialise(remaining.join(final, "q_id", "left_anti"))
        if remaining.isEmpty():
            break
    top = reduce(DataFrame.unionByName, found).join(pool, "c_id").join(asked, "q_id").withColumn("sim", similarity())
    return top.select("q_rk", "q_event_cause", "pos", "c_rk", "c_start", "c_event_cause", "sim", "sim_r", *[f"c_x_{c}" for c in pool_extras])


def summarise(top: DataFrame, queries: DataFrame) -> DataFrame:
    """One row per query: estimate = sum(sim y)/sum(sim), spread = weighted
    population std, support = analogs kept, analog_ids in rank order,
    same_cause = analogs sharing the query's cause. Also keeps the ranked
    analog items (id, start, cause, sim and the pool extras)."""
    extras = [c for c in top.columns if c.startswith("c_x_")]
    item = F.struct("pos", F.col("c_rk").alias("rk"), F.col("c_event_cause").alias("cause"), "sim",
                    *[F.col(c).alias(c[4:]) for c in extras])
    agg = top.groupBy("q_rk").agg(
        F.sum(F.col("sim") * F.col("c_x_y")).alias("swy"),
        F.sum("sim").alias("sw"),
        F.count(F.lit(1)).cast("int").alias("support"),
        F.count_if(F.col("c_event_cause") == F.col("q_event_cause")).cast("int").alias("same_cause"),
        F.array_sort(F.collect_list(item)).alias("analogs"),
    )
    agg = agg.withColumn("estimate", F.col("swy") / F.col("sw"))
    agg = agg.withColumn(
        "spread",
        F.sqrt(F.aggregate("analogs", F.lit(0.0),
                           lambda acc, x: acc + x["sim"] * F.pow(x["y"] - F.col("estimate"), 2)) / F.col("sw")))
    agg = agg.withColumn("analog_ids", F.transform("analogs", lambda x: x["rk"]))
    base = queries.select(F.col("row_key").alias("q_rk"))
    out = base.join(agg, "q_rk", "left")
    return out.select(
        F.col("q_rk").alias("row_key"),
        F.col("estimate"), F.col("spread"),
        F.coalesce(F.col("support"), F.lit(0)).alias("support"),
        F.coalesce(F.col("analog_ids"), F.array().cast("array<string>")).alias("analog_ids"),
        F.coalesce(F.col("same_cause"), F.lit(0)).alias("same_cause"),
        F.col("analogs"),
    )


def retrieve_analogs(queries: DataFrame, pool: DataFrame, cfg: PlanConfig = DEFAULT,
                     pool_extras: list[str] | None = None) -> DataFrame:
    """row_key, estimate, spread, support, analog_ids, same_cause, analogs
    for every query row."""
    return summarise(search(queries, pool, cfg, pool_extras=pool_extras), queries)
