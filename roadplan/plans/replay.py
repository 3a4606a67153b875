"""Historical replay: forecast each replayed incident from analogs among the
training incidents blended with a base forecast, plan each day's officers,
and compare against the outcomes that followed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.plans.history import clean_incidents, modelling_frame
from roadplan.session import checkpoint_dir, materialise, scratch_path
from roadplan.sources.outputs import publish
from roadplan.operators.analogs import retrieve_analogs
from roadplan.operators.planning import (
    allocate, allocation, analog_weight, blended, mitigated, rank_in_slices, top_ranks,
    with_slice_sizes,
)

QUERY_COLUMNS = ["row_key", "start_dt", "event_cause", "requires_road_closure", "corridor", "lat", "lon"]

PLAYBOOK_COLUMNS = [
    "slice", "row_key", "event_id", "event_cause", "corridor", "requires_road_closure",
    "predicted", "population_exposure", "score", "rank", "officers", "analog_ids",
    "overridden", "override_officers",
]

REPLAY_LOG_COLUMNS = [
    "slice", "row_key", "event_id", "event_cause", "event_type", "predicted", "outcome",
    "observed", "population_exposure", "score", "rank", "officers",
]


@dataclass
class Replay:
    scored: DataFrame    # every query row: analogs, weight, base, predicted
    plan: DataFrame      # plan rows with slice, score, rank, officers, outcome


def forecast(queries: DataFrame, pool: DataFrame, cfg: PlanConfig = DEFAULT,
             base: Column | None = None, pool_extras: list[str] | None = None) -> DataFrame:
    """Queries with estimate, spread, support, analog_ids, w, base and the
    blended prediction. The base forecast defaults to the synthetic signal."""
    extras = list(dict.fromkeys(["y"] + (pool_extras or [])))
    q_cols = QUERY_COLUMNS + (["cutoff"] if "cutoff" in queries.columns else [])
    an = retrieve_analogs(queries.select(*q_cols), pool.select(*QUERY_COLUMNS, *extras), cfg, pool_extras=extras)
    out = queries.join(an, "row_key")
    out = out.withColumn("base", base if base is not None else F.col("signal"))
    out = out.withColumn("w", analog_weight(cfg))
    return out.withColumn("predicted", blended(F.col("base")))


def plan_days(scored: DataFrame, cfg: PlanConfig = DEFAULT, slice_cols: list[str] | None = None) -> DataFrame:
    """Plan rows (non-null outcome and forecast) ranked by predicted delay x
    exposure within each slice and given officers from the slice's pool."""
    slice_cols = slice_cols or ["slice"]
    plan = scored.filter(F.col("y").isNotNull() & F.col("predicted").isNotNull())
    plan = plan.withColumn("score", F.col("predicted") * F.col("population_exposure"))
    plan = rank_in_slices(plan, slice_cols)
    return allocate(plan, slice_cols, "rank", cfg)


def run_replay(frame: DataFrame, cfg: PlanConfig = DEFAULT, planned_only: bool = False) -> Replay:
    """frame: modelling frame with split. Analog pool = observed train rows."""
    queries = frame.filter(F.col("split") == "replay")
    pool = frame.filter((F.col("split") == "train") & (F.col("observed") == 1) & F.col("y").isNotNull())
    scored = materialise(forecast(queries, pool, cfg))
    rows = scored.filter(F.col("event_type") == "planned") if planned_only else scored
    plan = materialise(plan_days(rows, cfg))
    return Replay(scored=scored, plan=plan)


def daily_playbook(plan: DataFrame) -> DataFrame:
    return plan.select(
        *[c for c in PLAYBOOK_COLUMNS if c not in ("overridden", "override_officers")],
        F.lit(False).alias("overridden"), F.lit(None).cast("int").alias("override_officers"),
    )


def replay_log(plan: DataFrame) -> DataFrame:
    return plan.select(
        "slice", "row_key", "event_id", "event_cause", "event_type", "predicted",
        F.col("y").alias("outcome"), "observed", "population_exposure", "score", "rank", "officers",
    )


def kpi_aggs() -> list[Column]:
    obs = F.col("observed") == 1
    err = F.col("predicted") - F.col("outcome")
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(obs).alias("n_observed"),
        F.avg(F.when(obs, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(obs, err * err))).alias("rmse"),
        F.sum(F.when(obs, F.col("outcome") / 60 * F.col("population_exposure"))).alias("vehicle_hours"),
        F.avg(F.when(obs, F.col("outcome"))).alias("mean_clearance_min"),
    ]


def replay_kpis(log: DataFrame) -> DataFrame:
    """One row of forecast-error, delay and deployment KPIs over a replay log."""
    return log.agg(
        *kpi_aggs(),
        F.count_distinct("slice").alias("playbooks"),
        F.coalesce(F.sum("officers"), F.lit(0)).cast("long").alias("officers_total"),
    ).select(
        F.col("n_events").cast("long"), F.col("n_observed").cast("long"), "mae", "rmse",
        "vehicle_hours", "mean_clearance_min", F.col("playbooks").cast("long"), "officers_total")


def playbook_tally(plan: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return plan.groupBy("slice").agg(
        F.count(F.lit(1)).alias("chokepoints"),
        F.sum("officers").cast("long").alias("officers_used"),
        F.count_if(F.col("requires_road_closure")).alias("closures"),
    ).select("slice", "chokepoints", "officers_used",
             F.lit(cfg.officer_pool).alias("officer_pool"), F.col("closures").cast("long"))


MODES = ("none", "uniform", "system")


class NoLift(ValueError):
    """The replay's target does not respond to officers."""


def lift_allocations(plan: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Per plan row and mode: officers and mitigated outcome. Allocation uses
    the forecast ranking (system), key order (uniform) or nobody (none)."""
    if "target" in plan.columns and not plan.filter("target <> 'synthetic'").isEmpty():
        raise NoLift("lift is only defined for the synthetic target; the real duration "
                         "target does not respond to deployment")
    base = plan.select("slice", "row_key", F.col("y").alias("outcome"), "observed",
                       "population_exposure", "officers")
    sized = with_slice_sizes(base, ["slice"])
    uniform = top_ranks(sized.select("slice", "row_key", "slice_n"), ["slice"], [F.col("row_key").asc()],
                        cfg.officer_pool, "u_rank")
    uniform = uniform.withColumn("u_officers", allocation(F.col("u_rank"), F.col("slice_n"), cfg)) \
                     .select("row_key", "u_officers")
    rows = sized.join(uniform, "row_key", "left").fillna({"u_officers": 0})
    modes = F.array(
        F.struct(F.lit("none").alias("mode"), F.lit(0).alias("officers")),
        F.struct(F.lit("uniform").alias("mode"), F.col("u_officers").cast("int").alias("officers")),
        F.struct(F.lit("system").alias("mode"), F.col("officers").cast("int").alias("officers")),
    )
    out = rows.select("slice", "row_key", "outcome", "observed", "population_exposure",
                      F.explode(modes).alias("m"))
    out = out.select(F.col("m.mode").alias("mode"), "row_key", "slice", F.col("m.officers").alias("officers"),
                     "outcome", "observed", "population_exposure")
    return out.withColumn("mitigated", mitigated(F.col("outcome"), F.col("officers"), cfg))


def _nonzero(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit(0.0)) == 0, F.lit(1.0)).otherwise(c)


def lift(allocs: DataFrame) -> DataFrame:
    """Vehicle-hours and mean clearance per mode over observed rows, with the
    percentage saved against no deployment and system against uniform.
    One aggregation pass computes every mode; the row per mode is unpivoted
    from it, so the reference figures need no join."""
    obs = F.col("observed") == 1
    aggs = []
    for m in MODES:
        in_mode = obs & (F.col("mode") == m)
        aggs.append(F.sum(F.when(in_mode, F.col("mitigated") / 60 * F.col("population_exposure"))).alias(f"vh_{m}"))
        aggs.append(F.avg(F.when(in_mode, F.col("mitigated"))).alias(f"cl_{m}"))
        aggs.append(F.count_if(F.col("mode") == m).alias(f"n_{m}"))
    one = allocs.agg(*aggs)
    for m in MODES:
        one = one.withColumn(f"vh_{m}", F.when(F.col(f"n_{m}") > 0, F.coalesce(F.col(f"vh_{m}"), F.lit(0.0))))
    rows = F.array(*[
        F.struct(F.lit(m).alias("mode"), F.col(f"vh_{m}").alias("vehicle_hours"),
                 F.col(f"cl_{m}").alias("clearance_min"), F.col(f"n_{m}").alias("n"))
        for m in MODES])
    out = one.select("*", F.explode(rows).alias("r")).filter(F.col("r.n") > 0)
    return out.select(
        F.col("r.mode").alias("mode"), F.col("r.vehicle_hours").alias("vehicle_hours"),
        F.col("r.clearance_min").alias("clearance_min"),
        (100 * (F.col("vh_none") - F.col("r.vehicle_hours")) / _nonzero(F.col("vh_none"))).alias("lift_vs_none_pct"),
        (100 * (F.col("vh_uniform") - F.col("vh_system")) / _nonzero(F.col("vh_uniform"))).alias("system_vs_uniform_pct"),
    )


# ---------------------------------------------------------------- jobs


def replay_frame(spark, data_dir: str, cfg: PlanConfig = DEFAULT, target: str = "synthetic") -> DataFrame:
    """Modelling frame of the incident history, materialised in the
    checkpoint folder: analogs, plans, KPIs and lift all start from it."""
    checkpoint_dir(spark)
    return materialise(modelling_frame(clean_incidents(spark, data_dir), cfg, target))


def replay_run(spark, data_dir: str, cfg: PlanConfig = DEFAULT, target: str = "synthetic",
               planned_only: bool = False) -> Replay:
    return run_replay(replay_frame(spark, data_dir, cfg, target), cfg, planned_only)


def analogs(spark, data_dir: str) -> DataFrame:
    """Top-5 analogs of each replay incident among earlier training incidents."""
    return replay_run(spark, data_dir).scored.select("row_key", "estimate", "spread", "support", "analog_ids")


def confidence_tier() -> Column:
    """strong / mixed / thin by how many analogs share the incident's cause."""
    same = F.col("same_cause")
    return F.when(same >= 3, "strong").when(same >= 1, "mixed").otherwise("thin")


def analog_confidence(spark, data_dir: str) -> DataFrame:
    scored = replay_run(spark, data_dir).scored
    return scored.select("row_key", F.col("same_cause").cast("int").alias("same_cause"), confidence_tier().alias("tier"))


def analog_weight_job(spark, data_dir: str) -> DataFrame:
    return replay_run(spark, data_dir).scored.select("row_key", "w")


def blend(spark, data_dir: str) -> DataFrame:
    return replay_run(spark, data_dir).scored.select("row_key", "base", "w", "predicted")


def chokepoint_rank(spark, data_dir: str) -> DataFrame:
    return replay_run(spark, data_dir).plan.select("slice", "row_key", "score", F.col("rank").cast("int"))


def officer_allocation(spark, data_dir: str) -> DataFrame:
    return replay_run(spark, data_dir).plan.select("slice", "row_key", F.col("rank").cast("int"), "officers")


def daily_playbook_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Playbook of every replayed day, also written by day under `out_dir`."""
    rows = daily_playbook(replay_run(spark, data_dir).plan)
    publish(rows, out_dir or scratch_path(spark, "playbook"), "slice")
    return rows


def playbook_tally_job(spark, data_dir: str) -> DataFrame:
    return playbook_tally(replay_run(spark, data_dir).plan)


def replay_log_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast, plan and outcome of every replayed incident, also written by day
    under `out_dir`."""
    rows = replay_log(replay_run(spark, data_dir).plan)
    publish(rows, out_dir or scratch_path(spark, "replay_log"), "slice")
    return rows


def replay_kpis_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """KPIs of the replay. With the sizes of the split they are also written as JSON
    under `out_dir`."""
    frame = replay_frame(spark, data_dir)
    kpis = materialise(replay_kpis(replay_log(run_replay(frame).plan)))
    sizes = {r["split"]: F.lit(r["count"]) for r in frame.groupBy("split").count().collect()}
    summary = kpis.withColumns({f"{split}_rows": sizes.get(split, F.lit(0)) for split in ("train", "replay")})
    publish(summary, out_dir or scratch_path(spark, "replay_kpis"), form="json")
    return kpis


def replay_kpis_duration(spark, data_dir: str) -> DataFrame:
    """Replay KPIs against the censored clearance duration: same forecasts and
    plans, outcomes and observed flags from the duration target, analog pool
    restricted to training incidents with an observed duration."""
    return replay_kpis(replay_log(replay_run(spark, data_dir, target="duration").plan))


def lift_job(spark, data_dir: str) -> DataFrame:
    return lift(lift_allocations(replay_run(spark, data_dir).plan))


def lift_planned_only(spark, data_dir: str) -> DataFrame:
    return lift(lift_allocations(replay_run(spark, data_dir, planned_only=True).plan))


def lift_allocations_job(spark, data_dir: str) -> DataFrame:
    return lift_allocations(replay_run(spark, data_dir).plan).select(
        "mode", "row_key", "slice", "officers", "outcome", "mitigated")
