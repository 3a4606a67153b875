"""Forecasts of uploaded files of upcoming incidents.

Each upload is cleaned like the history (row keys numbered within the file),
featurised together with the history (an upload row counts earlier history
rows and earlier rows of its own file as concurrent; history rows may gain
counts from earlier rows of the upload), matched against strictly earlier
history analogs, blended with the base forecast and planned with one officer
pool over the whole file. The plan is then shown as a reviewable ledger.

All uploads are processed in one distributed job keyed by upload_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.functions.text import strip
from roadplan.operators.features import event_span_km, population_exposure, with_time_features
from roadplan.operators.ingest import CLEAN_COLUMNS, IngestResult, ingest_events, report_counters
from roadplan.operators.planning import allocate, analog_weight, blended, rank_in_slices
from roadplan.operators.proximity import ProximitySpec, count_earlier_neighbours, neighbour_pairs
from roadplan.operators.analogs import search, summarise
from roadplan.operators.targets import with_synthetic_target
from roadplan.plans.history import clean_incidents
from roadplan.plans.replay import QUERY_COLUMNS
from roadplan.plans.upload_files import log_errors
from roadplan.session import materialise, scratch_path
from roadplan.sources.outputs import publish
from roadplan.sources.tables import read_table

PLAN_COLUMNS = ["upload_id", "row_key", "event_id", "predicted", "population_exposure", "score",
                "rank", "officers", "analog_ids"]


def ingest_uploads(spark: SparkSession, data_dir: str) -> IngestResult:
    raw = read_table(spark, data_dir, "upcoming_log")
    return ingest_events(raw, scope_cols=["upload_id"], carry_cols=["upload_id"])


def upload_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest counters per uploaded file; usable = at least one kept row."""
    res = ingest_uploads(spark, data_dir)
    rep = report_counters(res.flagged, ["upload_id"])
    return rep.select("upload_id", *[F.col(c).cast("long") for c in rep.columns if c != "upload_id"],
                      (F.col("kept_rows") > 0).alias("usable"))


def _features(df: DataFrame, concurrent: Column) -> DataFrame:
    out = with_time_features(df).withColumn("concurrent_events", concurrent)
    out = out.withColumn("event_span_km", event_span_km()).withColumn("population_exposure", population_exposure())
    return with_synthetic_target(out)


def combined(history: DataFrame, uploads: DataFrame, cfg: PlanConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Featurise uploads together with the history.

    Returns (upload rows with features and signal, history rows whose features
    change because of an upload, keyed by upload_id and row_key, with the
    recomputed signal and y)."""
    spec = ProximitySpec(cfg.concurrency_radius_km, cfg.concurrency_window_hours, cells_per_radius=2)
    pts = ["row_key", "start_dt", "lat", "lon"]
    up_pts = uploads.select("upload_id", *pts)
    keys = ["upload_id", "row_key"]
    vs_history = count_earlier_neighbours(up_pts, history.select(*pts), spec, query_keys=keys, out_col="n_hist")
    vs_own = count_earlier_neighbours(up_pts, up_pts, spec, query_keys=keys, scope_cols=["upload_id"], out_col="n_own")
    counts = vs_history.join(vs_own, keys)
    up = uploads.join(counts, keys)
    up = _features(up, (F.col("n_hist") + F.col("n_own")).cast("long")).drop("n_hist", "n_own")

    # History rows that start after an upload row within the window and radius
    # gain one count per such row, for that upload only.
    pair_spec = ProximitySpec(cfg.concurrency_radius_km, cfg.concurrency_window_hours)
    gained = neighbour_pairs(history.select(*pts), up_pts, pair_spec, data_cols=["upload_id"]) \
        .groupBy("upload_id", "row_key").agg(F.count(F.lit(1)).alias("gain"))
    hist_changed = history.select(*CLEAN_COLUMNS, "concurrent_events").join(gained, "row_key")
    hist_changed = _features(hist_changed, (F.col("concurrent_events") + F.col("gain")).cast("long"))
    return up, hist_changed.select("upload_id", "row_key", "signal", "y")


def forecast_uploads(history: DataFrame, uploads: DataFrame, cfg: PlanConfig = DEFAULT,
                     base_forecaster=None) -> DataFrame:
    """Upload rows with `predicted` and `score`. history: its modelling frame
    (features, signal, y); uploads: cleaned upload rows with upload_id.
    base_forecaster: DataFrame -> DataFrame adding a `base` column to upload
    rows with features (default: the synthetic signal)."""
    up, hist_changed = combined(history, uploads, cfg)
    up = materialise(up)
    queries = up.filter(F.col("signal").isNotNull())
    base = None
    if base_forecaster is not None:
        queries = base_forecaster(queries)
        base = F.col("base")
    # Upload row keys repeat across files: search on a file-qualified key.
    q = queries.select(F.concat_ws("#", F.col("upload_id").cast("string"), "row_key").alias("qid"),
                       *QUERY_COLUMNS).drop("row_key").withColumnRenamed("qid", "row_key")
    pool = history.filter(F.col("y").isNotNull()) \
        .select(*QUERY_COLUMNS, "y", "event_id", "address")
    top = search(q, pool, cfg, pool_extras=["y", "event_id", "address"])
    # Outcomes of analogs whose features the upload changed.
    top = top.withColumn("upload_id", F.split("q_rk", "#", 2).getItem(0).cast("long"))
    changed = hist_changed.select("upload_id", F.col("row_key").alias("c_rk"), F.col("y").alias("y_changed"))
    top = top.join(changed, ["upload_id", "c_rk"], "left") \
        .withColumn("c_x_y", F.coalesce("y_changed", "c_x_y")).drop("y_changed", "upload_id")
    an = summarise(top, q)
    parts = F.split("row_key", "#", 2)  # the key itself may hold a `#`
    an = an.withColumns({"upload_id": parts.getItem(0).cast("long"), "row_key": parts.getItem(1)})
    scored = queries.join(an, ["upload_id", "row_key"])
    if base is None:
        scored = scored.withColumn("base", F.col("signal"))
    scored = scored.withColumn("w", analog_weight(cfg)).withColumn("predicted", blended(F.col("base")))
    return scored.withColumn("score", F.col("predicted") * F.col("population_exposure"))


def plan_uploads(history: DataFrame, uploads: DataFrame, cfg: PlanConfig = DEFAULT,
                 base_forecaster=None) -> DataFrame:
    """As `forecast_uploads`, ranked and staffed with one pool of officers per upload."""
    plan = rank_in_slices(forecast_uploads(history, uploads, cfg, base_forecaster), ["upload_id"])
    return allocate(plan, ["upload_id"], "rank", cfg)


def history_frame(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    from roadplan.plans.history import modelling_frame

    return materialise(modelling_frame(clean_incidents(spark, data_dir), cfg, split=False))


def upload_plans(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    uploads = ingest_uploads(spark, data_dir).clean
    return materialise(plan_uploads(history_frame(spark, data_dir, cfg), uploads, cfg))


def upload_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Single-pool plan of every upload, also written by upload under `plans` in
    `out_dir`. Uploads without a usable row have no plan and are listed under `errors`."""
    out_dir = out_dir or scratch_path(spark, "upload_plan")
    publish(log_errors(read_table(spark, data_dir, "upcoming_log")), f"{out_dir}/errors", form="json")
    plan = upload_plans(spark, data_dir).select(*PLAN_COLUMNS)
    publish(plan, f"{out_dir}/plans", "upload_id")
    return plan


def combined_features(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    history = history_frame(spark, data_dir, cfg)
    up, _ = combined(history, ingest_uploads(spark, data_dir).clean, cfg)
    return up.select("upload_id", "row_key", "concurrent_events", "event_span_km", "population_exposure", "signal")


# ---------------------------------------------------------------- ledger views


def short_address(c: Column) -> Column:
    """First comma-separated part, trimmed, at most 40 characters; '' if null."""
    return F.coalesce(F.substring(strip(F.split(c, ",").getItem(0)), 1, 40), F.lit(""))


def ledger_rows(plan: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """The top ledger rows of each upload with readable fields."""
    top = plan.filter(F.col("rank") <= cfg.ledger_rows)
    short = short_address(F.col("address"))
    analogs = F.transform("analogs", lambda a: F.struct(
        a["event_id"].alias("id"), a["cause"].alias("cause"), short_address(a["address"]).alias("addr")))
    return top.select(
        "upload_id", F.col("rank").cast("int").alias("rank"), "event_id",
        F.col("event_cause").alias("cause"), F.col("event_type").alias("type"),
        F.coalesce(F.when(short != "", short), F.col("corridor"), F.lit("Event location")).alias("addr"),
        F.coalesce(F.col("corridor"), F.lit("Non-corridor")).alias("corridor"),
        F.date_format("start_dt", "HH:mm").alias("start"),
        F.round("predicted", 1).alias("predicted_delay"),
        F.round("population_exposure", 1).alias("exposure"),
        F.round("score", 1).alias("score"),
        "officers", F.col("requires_road_closure").alias("closure"), "lat", "lon",
        F.coalesce(analogs, F.array().cast("array<struct<id:string,cause:string,addr:string>>")).alias("analogs"),
        F.col("score").alias("raw_score"), "start_dt",
    )


LEDGER_COLUMNS = ["upload_id", "rank", "event_id", "cause", "type", "addr", "corridor", "start",
                  "predicted_delay", "exposure", "score", "officers", "closure", "lat", "lon", "analogs"]


def ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger of every upload, also written as JSON by upload under `out_dir`."""
    rows = ledger_rows(upload_plans(spark, data_dir)).select(*LEDGER_COLUMNS)
    publish(rows, out_dir or scratch_path(spark, "ledger"), "upload_id", form="json")
    return rows


def header_rows(plan: DataFrame, uploads_clean: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    shown = plan.filter(F.col("rank") <= cfg.ledger_rows).groupBy("upload_id").agg(
        F.date_format(F.min("start_dt"), "yyyy-MM-dd").alias("lo"),
        F.date_format(F.max("start_dt"), "yyyy-MM-dd").alias("hi"))
    totals = plan.groupBy("upload_id").agg(
        F.sum("officers").cast("long").alias("used"),
        F.count(F.lit(1)).alias("total_chokepoints"),
        F.count_if(F.col("requires_road_closure")).alias("closures"))
    planned = uploads_clean.groupBy("upload_id").agg(F.count_if(F.col("event_type") == "planned").alias("planned"))
    out = totals.join(shown, "upload_id").join(planned, "upload_id", "left")
    return out.select(
        "upload_id",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.concat_ws("|", "lo", "hi")).alias("day"),
        F.lit(cfg.officer_pool).alias("pool"), "used", F.col("total_chokepoints").cast("long"),
        F.coalesce("planned", F.lit(0)).cast("long").alias("planned"), F.col("closures").cast("long"))


def ledger_header(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = ingest_uploads(spark, data_dir).clean
    plan = materialise(plan_uploads(history_frame(spark, data_dir), uploads))
    return header_rows(plan, uploads)


def severity_rows(ledger_df: DataFrame) -> DataFrame:
    """Severity within each upload's ledger: normalised score, bar length,
    colour hue (null for closures, shown in fixed red) and suggested officers."""
    ext = ledger_df.groupBy("upload_id").agg(F.min("raw_score").alias("smin"), F.max("raw_score").alias("smax"))
    df = ledger_df.join(ext, "upload_id")
    lo = F.least(F.col("smin"), F.lit(0.0))
    span = F.greatest(F.lit(1.0), F.greatest(F.lit(1.0), F.col("smax")) - lo)
    df = df.withColumn("sev", (F.col("raw_score") - lo) / span)
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("sev")))
    hue = F.when(t < 0.5, 140 - 95 * t / 0.5).otherwise(45 - 45 * (t - 0.5) / 0.5)
    return df.select(
        "upload_id", "rank", "sev",
        F.floor(18 + 82 * F.col("sev") + 0.5).cast("int").alias("bar_pct"),
        F.when(F.col("closure"), F.lit(None).cast("double")).otherwise(hue).alias("hue"),
        F.when(F.col("closure") | (F.col("sev") >= 0.66), 3).when(F.col("sev") >= 0.33, 2).otherwise(1)
        .alias("officers_suggested"),
        "closure", "corridor", "officers", "lat", "lon",
    )


def severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_rows(ledger_rows(upload_plans(spark, data_dir))).select(
        "upload_id", "rank", "sev", "bar_pct", "hue", "officers_suggested")


def guidance_rows(ledger_df: DataFrame) -> DataFrame:
    """Guidance codes per ledger row: barricading, diversion, supervisor."""
    on_corridor = F.col("corridor") != "Non-corridor"
    closure = F.col("closure")
    return severity_rows(ledger_df).select(
        "upload_id", "rank",
        F.when(closure, "full").otherwise("light").alias("barricade"),
        F.when(closure & on_corridor, "divert_off_corridor").when(closure, "divert_around_site")
        .when(on_corridor, "meter_corridor_inflow").otherwise("none").alias("diversion"),
        (F.col("sev") >= 0.66).alias("supervisor"), "officers")


def operational_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return guidance_rows(ledger_rows(upload_plans(spark, data_dir)))


def diversion_rows(ledger_df: DataFrame) -> DataFrame:
    """End points about 1.2 km south-west and north-east of each closure."""
    led = ledger_df.filter(F.col("closure") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    dlat = F.lit(1.2 / 111)
    dlon = 1.2 / (111 * F.cos(F.radians("lat")))
    return led.select("upload_id", "rank", (F.col("lat") - dlat).alias("sw_lat"), (F.col("lon") - dlon).alias("sw_lon"),
                      (F.col("lat") + dlat).alias("ne_lat"), (F.col("lon") + dlon).alias("ne_lon"))


def diversion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return diversion_rows(ledger_rows(upload_plans(spark, data_dir)))


def pin_rows(ledger_df: DataFrame) -> DataFrame:
    """Spread pins sharing (4-decimal) coordinates along a golden-angle spiral."""
    led = ledger_df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    grp = Window.partitionBy("upload_id", F.round("lat", 4), F.round("lon", 4)).orderBy("rank")
    led = led.withColumn("n", (F.row_number().over(grp) - 1).cast("int"))
    a = 2.399 * F.col("n")
    r = 0.012 + 0.004 * F.col("n")
    return led.select(
        "upload_id", "rank", "n",
        F.when(F.col("n") == 0, F.col("lat")).otherwise(F.col("lat") + r * F.cos(a)).alias("pin_lat"),
        F.when(F.col("n") == 0, F.col("lon")).otherwise(F.col("lon") + r * F.sin(a) / F.cos(F.radians("lat")))
        .alias("pin_lon"))


def pin_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return pin_rows(ledger_rows(upload_plans(spark, data_dir)))


# ---------------------------------------------------------------- overrides


def latest_overrides(overrides: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Valid overrides (officers within 0..max), trimmed ids, the latest per id
    (ties by larger override_id), as one partial aggregation per id."""
    valid = overrides.filter(F.col("officers").isNotNull() & F.col("officers").between(0, cfg.max_override))
    valid = valid.withColumn("event_id", strip(F.col("event_id")))
    best = F.max_by(F.struct("officers", "reason", "override_id"), F.struct("overridden_at", "override_id"))
    return valid.groupBy("event_id").agg(best.alias("o")).select(
        "event_id", F.col("o.officers").alias("override_officers"), F.col("o.reason").alias("override_reason"))


def with_overrides(plan: DataFrame, overrides: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """`plan` with the latest valid override of each incident and the officers that
    result."""
    final = F.coalesce("override_officers", "officers").cast("int")
    return plan.join(latest_overrides(overrides, cfg), "event_id", "left").withColumns(
        {"overridden": F.col("override_officers").isNotNull(), "officers_final": final})


def apply_overrides(plan: DataFrame, overrides: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    return with_overrides(plan, overrides, cfg).select(
        "upload_id", "row_key", "event_id", F.col("officers").alias("officers_assigned"),
        "overridden", "override_officers", "override_reason", "officers_final")


def override_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plans with operators' overrides. Every override, valid or not, is kept in the
    audit log in `out_dir`."""
    overrides = read_table(spark, data_dir, "plan_overrides")
    publish(overrides, out_dir or scratch_path(spark, "override_audit"))
    return apply_overrides(upload_plans(spark, data_dir), overrides)


def override_tally(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    applied = override_apply(spark, data_dir)
    return applied.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("chokepoints"), F.count_if("overridden").alias("overridden_rows"),
        F.sum("officers_final").cast("long").alias("officers_used"),
    ).select("upload_id", F.col("chokepoints").cast("long"), F.col("overridden_rows").cast("long"),
             "officers_used", F.lit(cfg.officer_pool).alias("pool"),
             (F.col("officers_used") > cfg.officer_pool).alias("over_pool"))
