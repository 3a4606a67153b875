"""Ingest of all-text incident exports: typed clean rows, a quarantine side
list with reasons, and a one-row count report, from a single pass of column
expressions over the raw rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplan.config import KNOWN_CAUSES, PLANNED_CAUSES, VEHICLE_TYPES
from roadplan.functions.text import clean_text, parse_double, parse_timestamp
from roadplan.operators.numbering import number_within_groups
from roadplan.session import materialise
from roadplan.sources.schema import conform_event_columns

CLEAN_COLUMNS = [
    "row_key", "event_id", "event_cause", "event_type", "priority", "status",
    "requires_road_closure", "authenticated", "lat", "lon", "end_lat", "end_lon",
    "is_linear", "corridor", "zone", "junction", "police_station", "cargo_material",
    "address", "veh_type", "start_dt", "end_dt", "resolved_dt", "closed_dt", "created_dt",
]

QUARANTINE_COLUMNS = ["raw_id", "row_key", "kept", "reasons"]

REPORT_COUNTERS = [
    "total_rows", "kept_rows", "quarantined_event_type", "quarantined_priority",
    "bad_coordinates", "missing_start", "planned_rows",
]

BROADCAST_IDS = 1_000_000  # repeated ids that every task may hold, some 100 MB

VALID_EVENT_TYPES = ("planned", "unplanned")
VALID_PRIORITIES = ("High", "Low")
VALID_STATUSES = ("active", "resolved", "closed")


def _in(c: Column, values) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def flag_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with its cleaned, typed columns, its quarantine reasons
    and a `kept` flag. Raw columns are kept alongside (prefixed `raw.`-free,
    under their original names) for ordering and auditing."""
    raw = conform_event_columns(raw)
    # Clean each text column and parse each number once; the typed columns below refer to these.
    texts = ["id", "event_type", "priority", "event_cause", "veh_type", "status",
             "requires_road_closure", "authenticated", "corridor", "zone", "junction",
             "police_station", "cargo_material", "address", "start_datetime", "end_datetime",
             "resolved_datetime", "closed_datetime", "created_date"]
    numbers = ["latitude", "longitude", "endlatitude", "endlongitude"]
    raw = raw.select("*", *[clean_text(F.col(c)).alias(f"t_{c}") for c in texts],
                     *[parse_double(F.col(c)).alias(f"t_{c}") for c in numbers])

    def t(c: str) -> Column:
        return F.col(f"t_{c}")

    et = t("event_type")
    pr = t("priority")
    cause = t("event_cause")
    event_cause = F.when(_in(cause, KNOWN_CAUSES), cause).otherwise(F.lit("others"))
    lat0, lon0, e_lat, e_lon = map(t, numbers)
    good_coords = F.coalesce(lat0.between(-90, 90) & lon0.between(-180, 180), F.lit(False))
    zero_end = F.coalesce((e_lat == 0) & (e_lon == 0), F.lit(False))
    veh = t("veh_type")
    status = t("status")

    df = raw.select(
        "*",
        # Position at the scan: stable under recomputation, orders identical rows.
        F.monotonically_increasing_id().alias("src_pos"),
        F.col("id").alias("raw_id"),
        t("id").alias("event_id"),
        event_cause.alias("event_cause_c"),
        F.when(_in(et, VALID_EVENT_TYPES), et)
        .when(_in(event_cause, PLANNED_CAUSES), F.lit("planned"))
        .otherwise(F.lit("unplanned")).alias("event_type_c"),
        F.when(_in(pr, VALID_PRIORITIES), pr).otherwise(F.lit("Low")).alias("priority_c"),
        F.when(_in(status, VALID_STATUSES), status).alias("status_c"),
        F.coalesce(t("requires_road_closure") == "TRUE", F.lit(False)).alias("requires_road_closure_c"),
        F.coalesce(t("authenticated") == "yes", F.lit(False)).alias("authenticated_c"),
        F.when(good_coords, lat0).alias("lat"),
        F.when(good_coords, lon0).alias("lon"),
        F.when(~zero_end, e_lat).alias("end_lat"),
        F.when(~zero_end, e_lon).alias("end_lon"),
        t("corridor").alias("corridor_c"),
        t("zone").alias("zone_c"),
        t("junction").alias("junction_c"),
        t("police_station").alias("police_station_c"),
        t("cargo_material").alias("cargo_material_c"),
        t("address").alias("address_c"),
        F.when(_in(veh, VEHICLE_TYPES), veh).alias("veh_type_c"),
        parse_timestamp(t("start_datetime"), cleaned=True).alias("start_dt"),
        parse_timestamp(t("end_datetime"), cleaned=True).alias("end_dt"),
        parse_timestamp(t("resolved_datetime"), cleaned=True).alias("resolved_dt"),
        parse_timestamp(t("closed_datetime"), cleaned=True).alias("closed_dt"),
        parse_timestamp(t("created_date"), cleaned=True).alias("created_dt"),
        (et.isNotNull() & ~_in(et, VALID_EVENT_TYPES)).alias("bad_event_type"),
        (pr.isNotNull() & ~_in(pr, VALID_PRIORITIES)).alias("bad_priority"),
        (~good_coords).alias("bad_coordinates"),
    )
    df = df.drop(*[f"t_{c}" for c in texts + numbers])
    df = df.withColumn("is_linear", F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull())
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("bad_event_type"), F.lit("event_type")),
        F.when(F.col("bad_priority"), F.lit("priority")),
        F.when(F.col("bad_coordinates"), F.lit("coordinates")),
        F.when(F.col("start_dt").isNull(), F.lit("start")),
        F.when(F.col("event_id").isNull(), F.lit("id")),
    )))
    return (
        df.withColumn("reasons", reasons)
        .withColumn("kept", F.col("event_id").isNotNull() & F.col("start_dt").isNotNull())
    )


def typed(df: DataFrame) -> DataFrame:
    """Rename the cleaned columns to their final names (raw names are reused)."""
    out = df
    for name in ("event_cause", "event_type", "priority", "status", "requires_road_closure",
                 "authenticated", "corridor", "zone", "junction", "police_station",
                 "cargo_material", "address", "veh_type"):
        out = out.withColumn(name, F.col(f"{name}_c"))
    return out


def number_kept(flagged: DataFrame, raw_columns: list[str], scope_cols: list[str] | None = None,
                carry_cols: list[str] | None = None) -> DataFrame:
    """Kept rows with row_key = event_id:n, n counting rows of the same id
    (within the scope, e.g. one uploaded file) from 1 in order of raw values."""
    keys = [*(scope_cols or []), "event_id"]
    kept = flagged.filter("kept")
    # Long raw texts (routes, descriptions) end here unless the caller wants them.
    only_ordering = tuple(c for c in raw_columns if c not in {*keys, *(carry_cols or [])})
    # Most ids occur once: only the rows of the others have to be put in order.
    repeated = materialise(
        kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*[F.col(c).alias(f"again_{c}") for c in keys]))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in keys])
    n_repeated = repeated.count()
    if n_repeated <= BROADCAST_IDS:  # else whole rows would be shuffled to find the few
        repeated = F.broadcast(repeated)
    once = kept.join(repeated, same, "left_anti").drop(*only_ordering).withColumn("id_seq", F.lit(1))
    if n_repeated == 0:
        numbered = once
    else:
        # Putting rows in order reads them twice: the log is cleaned once for both.
        again = materialise(kept.join(repeated, same, "left_semi"))
        numbered = once.unionByName(number_within_groups(
            again, keys, list(raw_columns), tie_col="src_pos", out_col="id_seq", drop=only_ordering))
    return numbered.withColumn("row_key", F.concat_ws(":", "event_id", F.col("id_seq").cast("string")))


@dataclass
class IngestResult:
    flagged: DataFrame      # every raw row, cleaned, with reasons
    clean: DataFrame        # typed usable rows (CLEAN_COLUMNS)
    quarantine: DataFrame   # raw rows with at least one reason
    report: DataFrame       # one-row counters


def report_counters(flagged: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Ingest counters over raw rows, overall or per group (e.g. per upload)."""
    aggs = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("kept")).alias("kept_rows"),
        F.count_if(F.col("bad_event_type")).alias("quarantined_event_type"),
        F.count_if(F.col("bad_priority")).alias("quarantined_priority"),
        F.count_if(F.col("bad_coordinates")).alias("bad_coordinates"),
        F.count_if(F.col("start_dt").isNull()).alias("missing_start"),
        F.count_if(F.col("kept") & (F.col("event_type_c") == "planned")).alias("planned_rows"),
    ]
    if group_cols:
        return flagged.groupBy(*group_cols).agg(*aggs)
    return flagged.agg(*aggs)


def ingest_events(raw: DataFrame, scope_cols: list[str] | None = None,
                  carry_cols: list[str] | None = None) -> IngestResult:
    """Clean, type and number a raw all-text event frame.

    scope_cols: columns that partition the input into independent files
    (row_key numbering restarts in each). carry_cols: extra raw columns to
    keep next to the clean columns (e.g. the upload id)."""
    raw_columns = list(raw.columns)
    return finish_ingest(flag_rows(raw), raw_columns, scope_cols, carry_cols)


def finish_ingest(flagged: DataFrame, raw_columns: list[str], scope_cols: list[str] | None = None,
                  carry_cols: list[str] | None = None) -> IngestResult:
    """Number the kept rows of a flagged frame and derive the three outputs.
    `flagged` needs a unique, recomputation-stable src_pos column."""
    scope_cols = scope_cols or []
    carry_cols = carry_cols or []
    numbered = typed(number_kept(flagged, raw_columns, scope_cols, carry_cols))
    clean = numbered.select(*carry_cols, *CLEAN_COLUMNS)
    kept_q = numbered.filter(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)
    dropped_q = flagged.filter(~F.col("kept")).select(
        "raw_id", F.lit(None).cast("string").alias("row_key"), "kept", "reasons")
    quarantine = kept_q.unionByName(dropped_q)
    return IngestResult(flagged=flagged, clean=clean, quarantine=quarantine,
                        report=report_counters(flagged))
