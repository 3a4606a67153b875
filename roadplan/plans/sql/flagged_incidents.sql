-- Raw incident rows with cleaned, typed columns and quarantine flags (DuckDB).
flagged_src AS (
  SELECT *, row_number() OVER () AS src_pos FROM incident_log
),
flagged_txt AS (
  SELECT *,
    CASE WHEN regexp_replace(id, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') IN ('', 'NULL', 'null', 'None', 'nan', 'NaN') THEN NULL
         ELSE regexp_replace(id, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') END AS c_id,
    CASE WHEN regexp_replace(event_type, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') IN ('', 'NULL', 'null', 'None', 'nan', 'NaN') THEN NULL
         ELSE regexp_replace(event_type, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') END AS c_type,
    CASE WHEN regexp_replace(event_cause, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') IN ('', 'NULL', 'null', 'None', 'nan', 'NaN') THEN NULL
         ELSE regexp_replace(event_cause, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') END AS c_cause,
    CASE WHEN regexp_replace(priority, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') IN ('', 'NULL', 'null', 'None', 'nan', 'NaN') THEN NULL
         ELSE regexp_replace(priority, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') END AS c_priority,
    regexp_replace(status, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') AS c_status,
    regexp_replace(requires_road_closure, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') AS c_closure,
    regexp_replace(authenticated, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') AS c_auth,
    regexp_replace(veh_type, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') AS c_veh,
    CASE WHEN isnan(try_cast(trim(latitude) AS DOUBLE)) THEN NULL ELSE try_cast(trim(latitude) AS DOUBLE) END AS lat0,
    CASE WHEN isnan(try_cast(trim(longitude) AS DOUBLE)) THEN NULL ELSE try_cast(trim(longitude) AS DOUBLE) END AS lon0,
    CASE WHEN isnan(try_cast(trim(endlatitude) AS DOUBLE)) THEN NULL ELSE try_cast(trim(endlatitude) AS DOUBLE) END AS elat0,
    CASE WHEN isnan(try_cast(trim(endlongitude) AS DOUBLE)) THEN NULL ELSE try_cast(trim(endlongitude) AS DOUBLE) END AS elon0
  FROM flagged_src
),
flagged AS (
  SELECT *,
    coalesce(lat0 BETWEEN -90 AND 90 AND lon0 BETWEEN -180 AND 180, false) AS good_coords,
    CASE WHEN c_cause IN ('vehicle_breakdown','others','pot_holes','construction','water_logging','accident',
        'tree_fall','road_conditions','congestion','public_event','procession','vip_movement','protest')
      THEN c_cause ELSE 'others' END AS cause_ok,
    (c_type IS NOT NULL AND c_type NOT IN ('planned', 'unplanned')) AS bad_type,
    (c_priority IS NOT NULL AND c_priority NOT IN ('High', 'Low')) AS bad_priority,
    {ts:start_datetime} AS start_dt,
    {ts:end_datetime} AS end_dt,
    {ts:resolved_datetime} AS resolved_dt,
    {ts:closed_datetime} AS closed_dt,
    {ts:created_date} AS created_dt
  FROM flagged_txt
),
