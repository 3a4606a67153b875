"""Road closures: whether they shorten incidents, and which upcoming ones belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.functions.geo import km_to_lat_degrees
from roadplan.operators.components import components
from roadplan.operators.features import with_time_features
from roadplan.operators.proximity import ProximitySpec, neighbour_pairs
from roadplan.operators.targets import with_duration_target
from roadplan.plans.history import clean_incidents
from roadplan.plans.uploads import ingest_uploads
from roadplan.session import materialise

ALIKE = ["event_cause", "is_corridor", "weekday"]  # what comparable incidents share


def closure_effects(rows: DataFrame) -> DataFrame:
    """Durations `y` of incidents with a closure (`closed`) against those of the
    comparable ones without, by cause and for `all`. Repeated rows count each time.

    An incident's place among the comparable durations is looked up in counts by
    whole minutes, then within its minute, so no class has to fit into one task."""
    counts = materialise(
        rows.groupBy(*ALIKE, F.floor("y").alias("minute"), "y")
        .agg(F.count_if("closed").alias("closed"), F.count_if(~F.col("closed")).alias("open")))
    longer = Window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = counts.groupBy(*ALIKE, "minute").agg(F.sum("open").alias("open_then")).select(
        *ALIKE, "minute", F.sum("open_then").over(longer.partitionBy(*ALIKE).orderBy(F.desc("minute"))).alias("later"))
    within = F.sum("open").over(longer.partitionBy(*ALIKE, "minute").orderBy(F.desc("y")))
    placed = counts.withColumn("within", within).join(minutes, [*ALIKE, "minute"]).withColumn(
        "slower", F.coalesce("later", F.lit(0)) + F.coalesce("within", F.lit(0)) + F.col("open") / 2)
    classes = materialise(placed.groupBy(*ALIKE).agg(
        F.sum("closed").alias("closed"), F.sum("open").alias("open"), F.sum(F.col("closed") * F.col("y")).alias("closed_y"),
        F.sum(F.col("open") * F.col("y")).alias("open_y"), F.sum(F.col("closed") * F.col("slower")).alias("slower")))

    def mean(total: Column) -> Column:
        """Mean over the closed incidents that have comparable ones."""
        return F.try_divide(F.sum(F.when(F.col("open") > 0, total)), F.sum(F.when(F.col("open") > 0, F.col("closed"))))

    measures = [
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closures"),
        F.coalesce(F.sum(F.when(F.col("open") > 0, F.col("closed"))), F.lit(0)).alias("matched"),
        mean(F.col("closed_y")).alias("closed_min"),
        mean(F.col("closed") * F.try_divide("open_y", "open")).alias("comparable_min"),
        mean(F.try_divide("slower", "open")).alias("slower_share"),
    ]
    causes = classes.groupBy("event_cause").agg(*measures).filter("closures > 0")
    everything = classes.agg(*measures).select(F.lit("all").alias("event_cause"), "*")
    return causes.unionByName(everything).select(
        "event_cause", "closures", "matched", "closed_min", "comparable_min",
        (F.col("closed_min") - F.col("comparable_min")).alias("effect_min"), "slower_share")


def closure_effect(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Whether incidents with a closed road ended sooner than those of the same cause,
    kind of road and weekday without one. Only observed durations count."""
    timed = with_time_features(with_duration_target(clean_incidents(spark, data_dir), cfg)).filter("observed = 1")
    return closure_effects(timed.select(
        "event_cause", "is_corridor", F.weekday("start_dt").alias("weekday"), F.col("requires_road_closure").alias("closed"), "y"))


def closure_groups(closures: DataFrame, radius_km: float, window_hours: float) -> DataFrame:
    """Groups of closures that are connected by starts at most `window_hours` and
    `radius_km` apart, one row per closure.

    Closures in one cell of space and time are all that close, so only links between
    cells are searched for, and a busy place is one node of the graph."""
    spec = ProximitySpec(radius_km, window_hours)
    side = km_to_lat_degrees(radius_km) * 0.7  # the diagonal stays below the radius
    cell = F.concat_ws(":", F.floor(F.col("lat") / side), F.floor(F.col("lon") / side),
                       F.floor(F.unix_micros("start_dt") / spec.window_us))
    rows = materialise(closures.select("upload_id", "row_key", "event_id", "start_dt", "lat", "lon", cell.alias("cell")))
    points = materialise(
        rows.groupBy("cell", "start_dt", "lat", "lon").agg(F.min(F.concat_ws("#", "upload_id", "row_key")).alias("row_key")))
    links = neighbour_pairs(points, points.withColumnRenamed("cell", "earlier_cell"), spec, ["cell"], data_cols=["earlier_cell"])
    names = components(links.select(F.col("cell").alias("a"), F.col("earlier_cell").alias("b")))
    named = rows.join(names, F.col("cell") == F.col("node"), "left").withColumn("name", F.coalesce("name", "cell"))
    groups = named.groupBy("name").agg(
        F.min(F.struct("start_dt", "upload_id", "row_key")).alias("first"), F.count_distinct("event_id").alias("events"),
        F.max("start_dt").alias("last_start"))
    return named.select("upload_id", "row_key", "name").join(groups, "name").select(
        "upload_id", "row_key", F.col("first.upload_id").alias("group_upload_id"), F.col("first.row_key").alias("group_key"),
        "events", F.col("first.start_dt").alias("first_start"), "last_start")


def joint_closures(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Upcoming closures of all uploads, grouped where one joint plan should cover them."""
    upcoming = ingest_uploads(spark, data_dir).clean
    closures = upcoming.filter("requires_road_closure and lat is not null and lon is not null")
    return closure_groups(closures, cfg.concurrency_radius_km, cfg.concurrency_window_hours)
