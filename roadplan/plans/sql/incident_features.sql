-- Features of clean incidents: calendar encodings, flags, span, exposure, concurrency (DuckDB).
clean_geo AS (
  SELECT *, (end_lat IS NOT NULL AND end_lon IS NOT NULL) AS is_linear_b,
         hour(start_dt) AS h, isodow(start_dt) - 1 AS wd, dayofyear(start_dt) AS y_doy,
         epoch_us(start_dt) AS ts_us
  FROM clean_events
),
nearby_pairs AS (
  SELECT a.row_key AS later_key, b.row_key AS earlier_key,
         (a.ts_us - b.ts_us) / 60000000.0 AS gap_minutes,
         2 * 6371.0 * asin(sqrt(least(greatest(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2), 0), 1))) AS distance_km
  FROM clean_geo a JOIN clean_geo b
    ON b.ts_us <= a.ts_us AND a.ts_us - b.ts_us <= 10800000000
   AND (b.ts_us < a.ts_us OR b.row_key < a.row_key)
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
),
concurrency AS (
  SELECT c.row_key, count(p.earlier_key) FILTER (WHERE p.distance_km <= 3.0)::BIGINT AS concurrent_events
  FROM clean_geo c LEFT JOIN nearby_pairs p ON p.later_key = c.row_key
  GROUP BY c.row_key
),
features AS (
  SELECT g.*,
    sin(2 * pi() * h / 24) AS hour_sin, cos(2 * pi() * h / 24) AS hour_cos,
    sin(2 * pi() * wd / 7) AS dow_sin, cos(2 * pi() * wd / 7) AS dow_cos,
    sin(2 * pi() * y_doy / 366) AS doy_sin, cos(2 * pi() * y_doy / 366) AS doy_cos,
    (wd >= 5)::INT AS is_weekend, h::INT AS hour_raw,
    (event_type = 'planned')::INT AS is_planned,
    requires_road_closure::INT AS requires_closure,
    (priority = 'High')::INT AS is_high_priority,
    is_linear_b::INT AS is_linear_i,
    authenticated::INT AS authenticated_i,
    coalesce(corridor IS NOT NULL AND corridor <> 'Non-corridor', false)::INT AS is_corridor,
    CASE WHEN NOT is_linear_b THEN 0.0
         WHEN lat IS NULL OR lon IS NULL THEN NULL
         ELSE 2 * 6371.0 * asin(sqrt(least(greatest(
            pow(sin(radians(end_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - lon) / 2), 2), 0), 1))) END
      AS event_span_km,
    k.concurrent_events
  FROM clean_geo g JOIN concurrency k USING (row_key)
),
signals AS (
  SELECT f.*,
    1.0 + 0.8 * is_corridor
        + 0.6 * (event_cause IN ('public_event','procession','vip_movement','protest','congestion'))::INT
        + 0.4 * requires_closure AS population_exposure,
    (CASE event_cause WHEN 'public_event' THEN 35 WHEN 'procession' THEN 30 WHEN 'vip_movement' THEN 25
        WHEN 'protest' THEN 28 WHEN 'construction' THEN 18 WHEN 'congestion' THEN 22 WHEN 'accident' THEN 20
        WHEN 'water_logging' THEN 24 WHEN 'road_conditions' THEN 12 WHEN 'pot_holes' THEN 8
        WHEN 'tree_fall' THEN 14 WHEN 'vehicle_breakdown' THEN 10 ELSE 6 END
      + 12 * requires_closure + 6 * is_high_priority + 8 * is_corridor
      + 5 * sqrt(concurrent_events) + 3 * event_span_km)
      * (1 + 0.4 * (exp(-pow(h - 9, 2) / 4) + exp(-pow(h - 18, 2) / 4))) AS signal
  FROM features f
),
targets AS (
  SELECT s.*,
    CASE WHEN signal IS NULL THEN NULL ELSE least(180.0, greatest(0.0, signal + 0.15 * signal *
      (sqrt(-2 * ln((CAST('0x' || substr(md5('42:' || row_key || ':1'), 1, 8) AS BIGINT) + 0.5) / 4294967296.0))
       * cos(2 * pi() * (CAST('0x' || substr(md5('42:' || row_key || ':2'), 1, 8) AS BIGINT) + 0.5) / 4294967296.0))))
    END AS y,
    CASE WHEN signal IS NULL THEN NULL ELSE 1 END AS observed,
    (epoch_us(least(resolved_dt, closed_dt, end_dt)) - ts_us) / 60000000.0 AS dur_m
  FROM signals s
),
