"""Closure jobs against brute force on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean

import pytest

from roadplan.plans.closures import closure_effects, closure_groups
from test_operators import T0, hav, make_points


def test_closure_effects_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["accident", "protest"]), rnd.choice([0, 1]), rnd.choice([0, 6]), rnd.random() < 0.3,
             rnd.choice([5.0, 5.25, 5.5, 6.0, rnd.uniform(0, 9)])) for _ in range(300)]
    rows += [("tree_fall", 0, 1, True, 7.0), ("congestion", 0, 1, False, 7.0)]  # without a comparable row, without a closure
    schema = "event_cause string, is_corridor int, weekday int, closed boolean, y double"
    got = {r["event_cause"]: tuple(r)[1:] for r in closure_effects(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"accident", "protest", "tree_fall", "all"}
    for cause in got:
        closed = [r for r in rows if r[3] and cause in (r[0], "all")]
        alike = [(r[4], [o[4] for o in rows if not o[3] and o[:3] == r[:3]]) for r in closed]
        alike = [(y, others) for y, others in alike if others]
        assert got[cause][:2] == (len(closed), len(alike))
        if not alike:
            assert got[cause][2:] == (None,) * 4
            continue
        with_closure, without = mean(y for y, _ in alike), mean(mean(o) for _, o in alike)
        slower = mean(mean((o > y) + (o == y) / 2 for o in others) for y, others in alike)
        assert got[cause][2:] == pytest.approx((with_closure, without, with_closure - without, slower))


def test_no_closures_leave_one_row(spark):
    empty = spark.createDataFrame([], "event_cause string, is_corridor int, weekday int, closed boolean, y double")
    assert [tuple(r) for r in closure_effects(empty).collect()] == [("all", 0, 0, None, None, None, None)]


def test_groups_match_brute_force(spark):
    """With dense places, repeated events, a long chain and starts exactly 3 h apart."""
    points = [(when, lat, lon) for _, when, lat, lon in make_points(n=150) if lat is not None]
    points += [(T0 + dt.timedelta(days=3, hours=3 * i), 10.0, 20.0 + 0.02 * i) for i in range(20)]
    points += [(T0 + dt.timedelta(days=9, hours=3, microseconds=i), 10.0, 20.0) for i in (0, 1)] + [(T0 + dt.timedelta(days=9), 10.0, 20.0)]
    rows = [(i % 3, f"k{i}", f"e{i // 2}", *p) for i, p in enumerate(points)]
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if abs((a[3] - b[3]).total_seconds()) <= 3 * 3600 and hav(a[4:], b[4:]) <= 3.0:
                group = [group[j] if g == group[i] else g for g in group]
    df = spark.createDataFrame(rows, "upload_id long, row_key string, event_id string, start_dt timestamp, lat double, lon double")
    got = {(r["upload_id"], r["row_key"]): tuple(r)[2:] for r in closure_groups(df, 3.0, 3.0).collect()}
    assert len(got) == len(rows)
    for row, g in zip(rows, group):
        members = [r for r, other in zip(rows, group) if other == g]
        first = min(members, key=lambda r: (r[3], r[0], r[1]))
        assert got[row[:2]] == (*first[:2], len({r[2] for r in members}), first[3], max(r[3] for r in members))
