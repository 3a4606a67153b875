"""Operators checked against brute-force Python on small frames the tests
build, including odd rows (missing coordinates, equal start times, dense
clusters, points across the antimeridian, hot keys)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from roadplan.functions.text import NUMBER, parse_double, parse_timestamp
from roadplan.operators import analogs, proximity
from roadplan.operators.analogs import retrieve_analogs
from roadplan.operators.ingest import flag_rows, ingest_events
from roadplan.operators.numbering import number_within_groups
from roadplan.operators.planning import allocation
from roadplan.operators.proximity import ProximitySpec, count_earlier_neighbours, neighbour_pairs

T0 = dt.datetime(2024, 1, 1)


def hav(a, b):
    if None in (a[0], a[1], b[0], b[1]):
        return None
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(max(x, 0.0), 1.0)))


def make_points(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.35:      # dense cluster
            lat, lon = 12.9 + rnd.uniform(-0.002, 0.002), 77.6 + rnd.uniform(-0.002, 0.002)
        elif kind < 0.45:    # across the antimeridian
            lat, lon = -16.5 + rnd.uniform(-0.02, 0.02), rnd.choice([179.99, -179.99]) + rnd.uniform(-0.005, 0.005)
        elif kind < 0.5:     # near the pole
            lat, lon = 89.99 + rnd.uniform(-0.005, 0.005), rnd.uniform(-180, 180)
        elif kind < 0.55:    # missing coordinates
            lat, lon = None, None
        else:
            lat, lon = 12.9 + rnd.uniform(-0.1, 0.1), 77.6 + rnd.uniform(-0.1, 0.1)
        minutes = rnd.choice([0, 0, 30, 180, 181]) + rnd.randint(0, 600)
        rows.append((f"k{i:04d}", T0 + dt.timedelta(minutes=minutes), lat, lon))
    return rows


def brute_pairs(rows, radius=3.0, window_h=3.0):
    out = set()
    for q in rows:
        for d in rows:
            if d is q:
                continue
            before = (d[1], d[0]) < (q[1], q[0])
            gap = (q[1] - d[1]).total_seconds()
            dist = hav((q[2], q[3]), (d[2], d[3]))
            if before and gap <= window_h * 3600 and dist is not None and dist <= radius:
                out.add((q[0], d[0]))
    return out


@pytest.fixture(scope="module")
def points(spark):
    rows = make_points()
    return rows, spark.createDataFrame(rows, "row_key string, start_dt timestamp, lat double, lon double")


def test_pairs_match_brute_force(points):
    rows, df = points
    got = {(r["row_key"], r["earlier_key"]) for r in neighbour_pairs(df, df).collect()}
    assert got == brute_pairs(rows)


def test_busy_cells_are_paired_in_blocks(points, monkeypatch):
    """Each pair once, also if one side of a cell is small."""
    rows, df = points
    monkeypatch.setattr(proximity, "BLOCK_ROWS", 9)
    expected = brute_pairs(rows)
    got = [(r["row_key"], r["earlier_key"]) for r in neighbour_pairs(df, df).collect()]
    assert len(got) == len(expected) and set(got) == expected
    few = df.filter("row_key < 'k0040'")
    got = [(r["row_key"], r["earlier_key"]) for r in neighbour_pairs(few, df).collect()]
    assert sorted(got) == sorted(p for p in expected if p[0] < "k0040")


@pytest.mark.parametrize("k", [1, 2, 3])
def test_counts_match_brute_force(points, k):
    rows, df = points
    expected = {}
    for q, _ in brute_pairs(rows):
        expected[q] = expected.get(q, 0) + 1
    spec = ProximitySpec(3.0, 3.0, cells_per_radius=k)
    got = {r["row_key"]: r["concurrent_events"] for r in count_earlier_neighbours(df, df, spec).collect()}
    assert set(got) == {r[0] for r in rows}
    assert all(got[key] == expected.get(key, 0) for key in got)


@pytest.mark.parametrize("crowd", [20, 20_000])
def test_timelines_serve_crowded_cells_only(points, monkeypatch, crowd):
    """Elsewhere incidents are compared in place, without a sorted timeline of every cell around them."""
    rows, df = points
    monkeypatch.setattr(proximity, "CROWDED", crowd)
    counts = count_earlier_neighbours(df, df, ProximitySpec(3.0, 3.0, cells_per_radius=2))
    assert ("Window" in counts._jdf.queryExecution().optimizedPlan().toString()) == (crowd == 20)
    assert sum(r["concurrent_events"] for r in counts.collect()) == len(brute_pairs(rows))


def two_pass(scores_rank_order, pool, lo=1, hi=4):
    """Literal greedy: everyone reached gets the minimum, leftovers top up
    the best-ranked rows to the maximum."""
    n = len(scores_rank_order)
    out = [0] * n
    left = pool
    for i in range(n):
        if left >= lo:
            out[i] = lo
            left -= lo
    for i in range(n):
        if out[i] and left > 0:
            extra = min(hi - lo, left)
            out[i] += extra
            left -= extra
    return out


@pytest.mark.parametrize("pool", [0, 1, 3, 7, 12, 100])
@pytest.mark.parametrize("n", [0, 1, 2, 5, 13])
def test_allocation_closed_form(spark, pool, n):
    rows = [(r + 1, n) for r in range(n)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "rank int, n long")
    from roadplan.config import PlanConfig

    got = [r["o"] for r in df.select(allocation(F.col("rank"), F.col("n"), PlanConfig(officer_pool=pool))
                                     .alias("o")).orderBy("rank").collect()] if pool > 0 else [0] * n
    assert got == two_pass(list(range(n)), pool)
    assert sum(got) <= pool
    assert all(a >= b for a, b in zip(got, got[1:]))


def test_numbering_hot_key(spark):
    rows = [("hot", f"v{i % 7}", i) for i in range(3000)] + [("a", "x", 1), ("b", "y", 2), ("b", "y", 3)]
    df = spark.createDataFrame(rows, "k string, v string, pos long")
    out = number_within_groups(df, ["k"], ["v"], tie_col="pos", out_col="n").collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["k"], []).append((r["n"], r["v"]))
    for k, items in by_key.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for _, v in items)


def test_numbering_of_many_rows(spark):
    """A hot key, a null key and 40 others; extra columns pass through."""
    n = 200_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 41 > 0, F.concat(F.lit("k"), F.col("id") % 41)).alias("k"),
        F.rand(3).alias("v"), F.lit("kept").alias("extra"), F.col("id").alias("pos"))
    got = number_within_groups(rows, ["k"], [F.col("v").desc()], "pos", "n")
    assert got.count() == n and got.select("k", "n").distinct().count() == n
    spans = got.groupBy("k").agg(F.min("n").alias("first"), (F.max("n") - F.count("n")).alias("missing")).collect()
    assert {(r["first"], r["missing"]) for r in spans} == {(1, 0)}


@pytest.mark.parametrize("text, number", [
    ("12.5", 12.5), (" -.5e1\u00a0", -5.0), ("12.5d", None), ("1f", None), ("Infinity", None), ("1e999", None), ("NaN", None), ("", None)])
def test_numbers_need_a_number_shape(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(parse_double(F.col("t"))).first()[0] == number


@pytest.mark.parametrize("text, hour", [
    ("2024-02-04 08:56:38+00", 8), ("2024-02-04T08:56:38.123456Z", 8), ("2024-02-04 08:56+0000", 8), ("04 Feb 2024 08:56", 8),
    ("2024-02-04 08:56:38+05:30", None), ("2024-02-04 08:56:38 PST", None), ("2024-02-04 08:56:38+0530", None), ("2024-02-04 x", None)])
def test_timestamps_need_a_known_shape(spark, text, hour):
    assert spark.createDataFrame([(text,)], "t string").select(F.hour(parse_timestamp(F.col("t")))).first()[0] == hour


def brute_analogs(queries, pool, k=5):
    res = {}
    for q in queries:
        cands = []
        for c in pool:
            if not c["start_dt"] < q["start_dt"]:
                continue
            d = hav((q["lat"], q["lon"]), (c["lat"], c["lon"]))
            loc = 0.0 if d is None else 2.5 * math.exp(-d * d / 8)
            dh = abs(q["start_dt"].hour - c["start_dt"].hour)
            e = min(dh, 24 - dh)
            sim = (3 * (q["event_cause"] == c["event_cause"]) + 1 * (q["requires_road_closure"] == c["requires_road_closure"])
                   + 1.5 * (q["corridor"] == c["corridor"]) + loc + 1.5 * math.exp(-e * e / 32)
                   + 1 * (q["start_dt"].weekday() == c["start_dt"].weekday()))
            cands.append((-round(sim, 9), -c["start_dt"].timestamp(), c["row_key"], sim, c["y"]))
        cands.sort()
        top = cands[:k]
        res[q["row_key"]] = [t[2] for t in top]
    return res


def test_cells_inside_the_radius_are_told_without_distances(spark):
    """Only cells whose corners all lie within it, and the incident's own cell always."""
    spec, width = ProximitySpec(cells_per_radius=2), 360 / 26_000
    rows = [(lat, lon, int((lat + 90) / spec.band_deg) + b, (int((lon + 180) / width) + j) % 26_000, 26_000)
            for lat, lon in [(12.9, 77.6), (-12.9, -179.9999), (0.001, 179.9999)] for b in (-2, -1, 0, 1, 2) for j in (-2, -1, 0, 1, 2)]
    cells = spark.createDataFrame(rows, "q_lat double, q_lon double, band long, lon_idx long, n_lon long")
    assert "asin" not in str(proximity._inside(spec)).lower()
    inside = {tuple(r)[:5] for r in cells.filter(proximity._inside(spec)).collect()}
    for row in rows:
        lat, lon, band, at, _ = row
        far = max(hav((lat, lon), ((band + y) * spec.band_deg - 90, (at + x) * width - 180)) for x in (0, 1) for y in (0, 1))
        assert (row in inside) <= (far <= spec.radius_km)
        assert (row in inside) >= (far <= spec.radius_km * 0.999)


def test_larger_pools_are_searched_in_finer_steps():
    first = [analogs.MAX_SIM - analogs.thresholds_for(n)[0] for n in (40_000, 400_000, 4_000_000)]
    assert first[0] == 1.0 and first[1] < 0.02 and first[2] == pytest.approx(first[1] / 10)
    steps = analogs.thresholds_for(4_000_000)
    assert list(steps) == sorted(steps, reverse=True)


def test_open_queries_meet_few_groups_of_candidates(spark):
    """A query is in at most four cells and two blocks of hours for each set of differing categories,
    and candidates that no open query asks for are dropped before they are joined."""
    rows = [(f"r{n}", T0 + dt.timedelta(hours=n), "accident", False, "Corridor 1", 12.9 + n, 77.6) for n in range(24)]
    df = spark.createDataFrame(rows, "row_key string, start_dt timestamp, event_cause string, "
                                     "requires_road_closure boolean, corridor string, lat double, lon double")
    q, c = analogs._prepare(df, "q_", []), analogs._prepare(df, "c_", [])
    for threshold in analogs.thresholds_for(4_000_000):
        most = analogs._keyed(q, "q_", threshold).groupBy("q_rk", "differing").count().agg(F.max("count")).first()[0]
        assert most <= 8
    keys = ["differing", "same", "at", "band", "lon_idx"]
    asked = analogs._keyed(q.filter("q_rk = 'r3'"), "q_", 10.4)
    assert [r["c_rk"] for r in analogs._asked_for(analogs._keyed(c, "c_", 10.4), asked, keys).collect()] == ["r3"]


def test_crowded_places_send_only_the_best_analogs(spark, monkeypatch):
    """However many candidates a query has nearby, k of each block leave the task that compares them,
    and a large pool takes hardly more steps than a small one."""
    assert len(analogs.thresholds_for(400_000_000)) <= len(analogs.THRESHOLDS) + 1
    rows = [(f"r{n:02d}", T0 + dt.timedelta(days=7 * (n % 3)), "accident", False, "Corridor 1", 12.9 + n * 1e-4, 77.6) for n in range(60)]
    df = spark.createDataFrame(rows, "row_key string, start_dt timestamp, event_cause string, "
                                     "requires_road_closure boolean, corridor string, lat double, lon double")
    q = analogs._prepare(df.filter("row_key = 'r02'"), "q_", []).withColumn("q_id", F.lit(2).cast("long"))
    c = analogs._prepare(df, "c_", []).withColumn("c_id", F.substring("c_rk", 2, 2).cast("long"))
    monkeypatch.setattr(analogs, "BLOCK_ROWS", 20)
    near = analogs._near_above(q, c, 9.5, 5).collect()
    assert 5 <= len(near) <= 3 * 5
    best = sorted(near, key=lambda r: (-r["sim_r"], r["c_id"]))[:5]
    assert [r["c_id"] for r in best] == [1, 3, 0, 4, 6]  # r02, r05 and so on do not start before it


def test_ingest_leaves_whole_rows_in_place(spark):
    """Only the few rows whose ids repeat are shuffled, also if Spark expects many ids."""
    columns = ["id", "event_type", "latitude", "longitude", "event_cause", "requires_road_closure", "start_datetime"]
    rows = [(f"i{n % 9}", "planned", "12.9", "77.6", "protest", "TRUE", "2024-02-04 08:56:38+00") for n in range(10)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = ingest_events(spark.createDataFrame(rows, columns)).clean
        plan = clean._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(r["row_key"] for r in clean.collect()) == sorted([*(f"i{n}:1" for n in range(9)), "i0:2"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "rightHint=(strategy=broadcast)" in plan


def test_coordinates_are_parsed_once(spark):
    """However many rules look at a number, its text is matched for one value only."""
    raw = spark.createDataFrame(
        [("i1", "12.9", "77.6", "0", "0", "planned", "protest", "2024-02-04 08:56:38+00")],
        ["id", "latitude", "longitude", "endlatitude", "endlongitude", "event_type", "event_cause", "start_datetime"])
    flagged = flag_rows(raw).select("lat", "lon", "end_lat", "end_lon", "bad_coordinates")
    assert tuple(flagged.first()) == (12.9, 77.6, None, None, False)
    matches = flagged._jdf.queryExecution().optimizedPlan().toString().count(NUMBER)
    assert matches <= 2 * 4  # the value, and the test that it is finite


def test_queries_are_not_repeated_for_time_buckets(points, monkeypatch):
    """A query has a row for each cell around; the bucket before comes with the data."""
    _, df = points
    seen, in_blocks = [], proximity._in_blocks

    def spy(probes, cells, *rest):
        seen.append((probes.count(), probes.select("q_rk", "band", "lon_idx").distinct().count()))
        return in_blocks(probes, cells, *rest)

    monkeypatch.setattr(proximity, "BLOCK_ROWS", 20)
    monkeypatch.setattr(proximity, "_in_blocks", spy)
    neighbour_pairs(df, df, ProximitySpec(3.0, 3.0))
    assert seen and all(rows == cells for rows, cells in seen)


@pytest.mark.parametrize("missing, spread, pool_size", [(0.08, 0.05, 0), (0.2, 0.6, 0), (0.08, 0.05, 1_000_000)])
def test_analogs_match_brute_force(spark, monkeypatch, missing, spread, pool_size):
    """Also with many incidents without coordinates, with far apart ones, and in the steps of a large pool."""
    steps = analogs.thresholds_for(pool_size)
    monkeypatch.setattr(analogs, "thresholds_for", lambda _: steps)
    rnd = random.Random(3)
    causes = ["vehicle_breakdown", "accident", "protest"]
    rows = []
    for i in range(500):
        lat, lon = (None, None) if rnd.random() < missing else (12.9 + rnd.uniform(-spread, spread), 77.6 + rnd.uniform(-spread, spread))
        rows.append(dict(
            row_key=f"r{i:04d}", start_dt=T0 + dt.timedelta(hours=rnd.randint(0, 24 * 40)),
            event_cause=rnd.choices(causes, [0.8, 0.19, 0.01])[0], requires_road_closure=rnd.random() < 0.2,
            corridor=rnd.choice([None, "Non-corridor", "Corridor 1", "Corridor 2"]), lat=lat, lon=lon,
            y=rnd.uniform(0, 60)))
    schema = ("row_key string, start_dt timestamp, event_cause string, requires_road_closure boolean, "
              "corridor string, lat double, lon double, y double")
    cols = ["row_key", "start_dt", "event_cause", "requires_road_closure", "corridor", "lat", "lon", "y"]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    queries = [r for r in rows if r["start_dt"] >= T0 + dt.timedelta(days=28)]
    pool = [r for r in rows if r["start_dt"] < T0 + dt.timedelta(days=28)]
    q_df = df.filter(F.col("start_dt") >= F.lit(T0 + dt.timedelta(days=28))).drop("y")
    p_df = df.filter(F.col("start_dt") < F.lit(T0 + dt.timedelta(days=28)))
    got = {r["row_key"]: list(r["analog_ids"]) for r in retrieve_analogs(q_df, p_df).collect()}
    assert got == brute_analogs(queries, pool)
