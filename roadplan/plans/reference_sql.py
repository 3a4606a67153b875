"""Reference SQL (DuckDB dialect) stating what several jobs return, used to
test the Spark implementations. Each statement runs over the raw tables
registered as views under their table names, with the session time zone UTC.

The statements are assembled from the CTE fragments in sql/*.sql so that
every query restates the cleaning rules independently of the Spark code."""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_TS_ISO = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"
_TS_DAY_FIRST = r"^\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}$"
_WS = r"'^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$'"


def _nullclean(col: str) -> str:
    t = f"regexp_replace({col}, {_WS}, '', 'g')"
    return f"CASE WHEN {t} IN ('', 'NULL', 'null', 'None', 'nan', 'NaN') THEN NULL ELSE {t} END"


def _ts(col: str) -> str:
    t = f"({_nullclean(col)})"
    norm = (f"regexp_replace(regexp_replace({t}, '([+-]\\d{{2}})(\\d{{2}})$', '\\1:\\2'), "
            f"'^(\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}})([+-]|Z|$)', '\\1:00\\2')")
    return (f"(CASE WHEN regexp_matches({t}, '{_TS_ISO}') THEN "
            f"(try_cast({norm} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') "
            f"WHEN regexp_matches({t}, '{_TS_DAY_FIRST}') THEN try_strptime({t}, '%d %b %Y %H:%M') END)")


def _expand(text: str) -> str:
    text = re.sub(r"\{ts:(\w+)\}", lambda m: _ts(m.group(1)), text)
    return re.sub(r"\{nullclean:(\w+)\}", lambda m: _nullclean(m.group(1)), text)


@cache
def fragment(name: str) -> str:
    raw = resources.files("roadplan.plans").joinpath("sql", f"{name}.sql").read_text()
    lines = [ln for ln in raw.splitlines() if not ln.startswith("--")]
    return _expand("\n".join(lines))


def with_fragments(names: list[str], select: str, **params: str) -> str:
    body = "\n".join(fragment(n) for n in names).rstrip().rstrip(",")
    for k, v in params.items():
        body = body.replace("{" + k + "}", v)
    body = re.sub(r"\{plan_filter\}", "", body)
    return f"WITH\n{body}\n{select}"


CLEAN = ["flagged_incidents", "clean_incidents"]

CLEAN_EVENTS_SQL = with_fragments(CLEAN, """
SELECT row_key, event_id, event_cause, event_type, priority, status, requires_road_closure,
       authenticated, lat, lon, end_lat, end_lon, (end_lat IS NOT NULL AND end_lon IS NOT NULL) AS is_linear,
       corridor, zone, junction, police_station, cargo_material, address, veh_type,
       start_dt, end_dt, resolved_dt, closed_dt, created_dt
FROM clean_events""")

QUARANTINE_SQL = with_fragments(CLEAN, """
SELECT f.id AS raw_id, c.row_key, (f.c_id IS NOT NULL AND f.start_dt IS NOT NULL) AS kept,
       list_sort(list_filter([
         CASE WHEN f.bad_type THEN 'event_type' END,
         CASE WHEN f.bad_priority THEN 'priority' END,
         CASE WHEN NOT f.good_coords THEN 'coordinates' END,
         CASE WHEN f.start_dt IS NULL THEN 'start' END,
         CASE WHEN f.c_id IS NULL THEN 'id' END], lambda x: x IS NOT NULL)) AS reasons
FROM flagged f
LEFT JOIN clean_events c ON c.src_pos = f.src_pos
WHERE f.bad_type OR f.bad_priority OR NOT f.good_coords OR f.start_dt IS NULL OR f.c_id IS NULL""")

INGEST_REPORT_SQL = with_fragments(["flagged_incidents"], """
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE c_id IS NOT NULL AND start_dt IS NOT NULL)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE bad_type)::BIGINT AS quarantined_event_type,
       count(*) FILTER (WHERE bad_priority)::BIGINT AS quarantined_priority,
       count(*) FILTER (WHERE NOT good_coords)::BIGINT AS bad_coordinates,
       count(*) FILTER (WHERE start_dt IS NULL)::BIGINT AS missing_start,
       count(*) FILTER (WHERE c_id IS NOT NULL AND start_dt IS NOT NULL AND
         (CASE WHEN c_type IN ('planned', 'unplanned') THEN c_type
               WHEN cause_ok IN ('construction','public_event','procession','vip_movement','protest') THEN 'planned'
               ELSE 'unplanned' END) = 'planned')::BIGINT AS planned_rows
FROM flagged""")

FEATURES = CLEAN + ["incident_features"]

TIME_FEATURES_SQL = with_fragments(FEATURES, """
SELECT row_key, hour_sin, hour_cos, dow_sin, dow_cos, doy_sin, doy_cos, is_weekend, hour_raw, is_planned,
       requires_closure, is_high_priority, is_linear_i AS is_linear, authenticated_i AS authenticated, is_corridor
FROM features""")

EVENT_SPAN_SQL = with_fragments(FEATURES, "SELECT row_key, event_span_km FROM features")

EXPOSURE_SQL = with_fragments(FEATURES, "SELECT row_key, population_exposure FROM signals")

CONCURRENCY_SQL = with_fragments(FEATURES, "SELECT row_key, concurrent_events FROM concurrency")

NEARBY_EVENT_PAIRS_SQL = with_fragments(FEATURES, """
SELECT earlier_key, later_key, gap_minutes, distance_km FROM nearby_pairs WHERE distance_km <= 3.0""")

FEATURE_FRAME_SQL = with_fragments(FEATURES, """
SELECT row_key, hour_sin, hour_cos, dow_sin, dow_cos, doy_sin, doy_cos, is_weekend, hour_raw, is_planned,
       requires_closure, is_high_priority, is_linear_i AS is_linear, authenticated_i AS authenticated,
       event_cause, corridor, zone, veh_type, event_span_km, is_corridor, concurrent_events
FROM features""")

SYNTHETIC_SIGNAL_SQL = with_fragments(FEATURES, "SELECT row_key, signal FROM signals")

SYNTHETIC_TARGET_SQL = with_fragments(FEATURES, "SELECT row_key, y, observed FROM targets")

DURATION_TARGET_SQL = with_fragments(FEATURES, """
SELECT row_key,
  CASE WHEN dur_m BETWEEN 0 AND 4320 THEN dur_m WHEN dur_m > 4320 THEN 4320.0
       ELSE greatest((epoch_us(coalesce(created_dt, start_dt)) - ts_us) / 60000000.0, 1.0) END AS y,
  CASE WHEN dur_m BETWEEN 0 AND 4320 THEN 1 ELSE 0 END AS observed
FROM targets""")

DURATION_CLASS_COUNTS_SQL = with_fragments(FEATURES, """
SELECT k.duration_class, count(t.row_key)::BIGINT AS rows
FROM (VALUES ('observed'), ('over_cap'), ('negative'), ('none')) k(duration_class)
LEFT JOIN targets t ON k.duration_class = CASE WHEN t.dur_m IS NULL THEN 'none' WHEN t.dur_m < 0 THEN 'negative'
                                          WHEN t.dur_m > 4320 THEN 'over_cap' ELSE 'observed' END
GROUP BY k.duration_class""")

DURATION_SUMMARY_SQL = with_fragments(FEATURES, """
SELECT count(*) FILTER (WHERE dur_m BETWEEN 0 AND 4320) / count(*)::DOUBLE AS observed_share,
       count(*) FILTER (WHERE dur_m BETWEEN 0 AND 4320)::BIGINT AS observed_rows,
       quantile_cont(dur_m, 0.5) FILTER (WHERE dur_m BETWEEN 0 AND 4320) AS median_min,
       quantile_cont(dur_m, 0.9) FILTER (WHERE dur_m BETWEEN 0 AND 4320) AS p90_min
FROM targets""")

TIME_SPLIT_SQL = with_fragments(FEATURES, """
SELECT row_key, CASE WHEN ts_us <= cut THEN 'train' ELSE 'replay' END AS split,
       make_timestamp(floor(cut)::BIGINT) AS cut_ts
FROM clean_geo, (SELECT quantile_cont(ts_us::DOUBLE, 0.7) AS cut FROM clean_geo)""")

REPLAY = FEATURES + ["replay"]

ANALOGS_SQL = with_fragments(REPLAY, "SELECT row_key, estimate, spread, support, analog_ids FROM analog_sum")

ANALOG_CONFIDENCE_SQL = with_fragments(REPLAY, """
SELECT row_key, same_cause,
       CASE WHEN same_cause >= 3 THEN 'strong' WHEN same_cause >= 1 THEN 'mixed' ELSE 'thin' END AS tier
FROM analog_sum""")

ANALOG_WEIGHT_SQL = with_fragments(REPLAY, "SELECT row_key, w FROM blended")

BLEND_SQL = with_fragments(REPLAY, "SELECT row_key, base, w, predicted FROM scored")

CHOKEPOINT_RANK_SQL = with_fragments(REPLAY, "SELECT slice, row_key, score, rank::INT AS rank FROM plan")

OFFICER_ALLOCATION_SQL = with_fragments(REPLAY, "SELECT slice, row_key, rank::INT AS rank, officers::INT AS officers FROM plan")

DAILY_PLAYBOOK_SQL = with_fragments(REPLAY, """
SELECT slice, row_key, event_id, event_cause, corridor, requires_road_closure, predicted, population_exposure,
       score, rank::INT AS rank, officers::INT AS officers, analog_ids, false AS overridden,
       NULL::INT AS override_officers
FROM plan""")

PLAYBOOK_TALLY_SQL = with_fragments(REPLAY, """
SELECT slice, count(*)::BIGINT AS chokepoints, sum(officers)::BIGINT AS officers_used, 12 AS officer_pool,
       count(*) FILTER (WHERE requires_road_closure)::BIGINT AS closures
FROM plan GROUP BY slice""")

REPLAY_LOG_SQL = with_fragments(REPLAY, """
SELECT slice, row_key, event_id, event_cause, event_type, predicted, y AS outcome, observed,
       population_exposure, score, rank::INT AS rank, officers::INT AS officers
FROM plan""")

_KPIS = """
SELECT count(*)::BIGINT AS n_events, count(*) FILTER (WHERE observed = 1)::BIGINT AS n_observed,
       avg(abs(predicted - y)) FILTER (WHERE observed = 1) AS mae,
       sqrt(avg(pow(predicted - y, 2)) FILTER (WHERE observed = 1)) AS rmse,
       sum(y / 60 * population_exposure) FILTER (WHERE observed = 1) AS vehicle_hours,
       avg(y) FILTER (WHERE observed = 1) AS mean_clearance_min,
       count(DISTINCT slice)::BIGINT AS playbooks, coalesce(sum(officers), 0)::BIGINT AS officers_total
FROM plan"""

REPLAY_KPIS_SQL = with_fragments(REPLAY, _KPIS)

_LIFT = """
SELECT l.mode, coalesce(l.vh, 0.0) AS vehicle_hours, l.clearance_min,
       100 * (n.vh - coalesce(l.vh, 0.0)) / CASE WHEN coalesce(n.vh, 0) = 0 THEN 1 ELSE n.vh END AS lift_vs_none_pct,
       100 * (u.vh - s.vh) / CASE WHEN coalesce(u.vh, 0) = 0 THEN 1 ELSE u.vh END AS system_vs_uniform_pct
FROM lift_modes l, (SELECT coalesce(vh, 0.0) AS vh FROM lift_modes WHERE mode = 'none') n,
     (SELECT coalesce(vh, 0.0) AS vh FROM lift_modes WHERE mode = 'uniform') u,
     (SELECT coalesce(vh, 0.0) AS vh FROM lift_modes WHERE mode = 'system') s"""

LIFT_SQL = with_fragments(REPLAY, _LIFT)

LIFT_PLANNED_ONLY_SQL = with_fragments(REPLAY, _LIFT, plan_filter="AND event_type = 'planned'")

LIFT_ALLOCATIONS_SQL = with_fragments(REPLAY, """
SELECT mode, row_key, slice, officers::INT AS officers, outcome, mitigated FROM mitig""")
