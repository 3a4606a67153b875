"""Replay jobs against their brute-force DuckDB statements (one replay run
per data folder, shared by all comparisons)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, data_dir, duck
from roadplan.plans import reference_sql as ref
from roadplan.plans import replay as jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark):
    d = data_dir(request.param)
    return d, jobs.replay_run(spark, d), jobs.replay_run(spark, d, planned_only=True)


def views(r, planned):
    sc, plan = r.scored, r.plan
    return {
        "analogs": (sc.select("row_key", "estimate", "spread", "support", "analog_ids"), ref.ANALOGS_SQL),
        "analog_confidence": (sc.select("row_key", F.col("same_cause").cast("int"),
                                        F.when(F.col("same_cause") >= 3, "strong").when(F.col("same_cause") >= 1, "mixed")
                                        .otherwise("thin").alias("tier")), ref.ANALOG_CONFIDENCE_SQL),
        "blend": (sc.select("row_key", "base", "w", "predicted"), ref.BLEND_SQL),
        "chokepoint_rank": (plan.select("slice", "row_key", "score", F.col("rank").cast("int")), ref.CHOKEPOINT_RANK_SQL),
        "officer_allocation": (plan.select("slice", "row_key", F.col("rank").cast("int"), "officers"),
                               ref.OFFICER_ALLOCATION_SQL),
        "daily_playbook": (jobs.daily_playbook(plan), ref.DAILY_PLAYBOOK_SQL),
        "playbook_tally": (jobs.playbook_tally(plan), ref.PLAYBOOK_TALLY_SQL),
        "replay_log": (jobs.replay_log(plan), ref.REPLAY_LOG_SQL),
        "replay_kpis": (jobs.replay_kpis(jobs.replay_log(plan)), ref.REPLAY_KPIS_SQL),
        "lift": (jobs.lift(jobs.lift_allocations(plan)), ref.LIFT_SQL),
        "lift_allocations": (jobs.lift_allocations(plan).select("mode", "row_key", "slice", "officers", "outcome",
                                                                 "mitigated"), ref.LIFT_ALLOCATIONS_SQL),
        "lift_planned_only": (jobs.lift(jobs.lift_allocations(planned.plan)), ref.LIFT_PLANNED_ONLY_SQL),
    }


NAMES = ["analogs", "analog_confidence", "blend", "chokepoint_rank", "officer_allocation", "daily_playbook",
         "playbook_tally", "replay_log", "replay_kpis", "lift", "lift_allocations", "lift_planned_only"]
KEYS = {"playbook_tally": ["slice"], "lift": ["mode"], "lift_planned_only": ["mode"],
        "lift_allocations": ["mode", "row_key"], "replay_kpis": None}


@pytest.mark.parametrize("name", NAMES)
def test_replay_matches_reference_sql(run, name):
    d, r, planned = run
    df, sql = views(r, planned)[name]
    assert_frames_match(df.toPandas(), duck(d).execute(sql).df(), KEYS.get(name, ["row_key"]))


def test_replay_laws(run):
    _, r, _ = run
    tally = jobs.playbook_tally(r.plan).collect()
    assert all(t["officers_used"] <= t["officer_pool"] for t in tally)
    lifts = {x["mode"]: x["vehicle_hours"] for x in jobs.lift(jobs.lift_allocations(r.plan)).collect()}
    assert lifts["system"] <= lifts["none"] + 1e-9 and lifts["uniform"] <= lifts["none"] + 1e-9
    assert r.scored.filter((F.col("w") < 0) | (F.col("w") > 0.1)).count() == 0
    assert r.scored.filter(F.col("predicted") < 0).count() == 0


def test_lift_refuses_duration_target(run):
    _, r, _ = run
    with pytest.raises(ValueError):
        jobs.lift_allocations(r.plan.withColumn("target", F.lit("duration")))
