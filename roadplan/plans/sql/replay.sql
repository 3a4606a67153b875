-- Replay by brute force: split, every candidate pair, top-5 analogs, blend, daily plans (DuckDB).
split AS (
  SELECT t.*, CASE WHEN ts_us <= cut THEN 'train' ELSE 'replay' END AS split
  FROM targets t, (SELECT quantile_cont(ts_us::DOUBLE, 0.7) AS cut FROM clean_geo)
),
analog_pairs AS (
  SELECT q.row_key AS q_rk, c.row_key AS c_rk, c.start_dt AS c_start, c.y AS c_y,
         c.event_cause AS c_cause, q.event_cause AS q_cause,
         3 * (q.event_cause = c.event_cause)::INT
         + (q.requires_road_closure = c.requires_road_closure)::INT
         + 1.5 * (q.corridor IS NOT DISTINCT FROM c.corridor)::INT
         + CASE WHEN q.lat IS NULL OR q.lon IS NULL OR c.lat IS NULL OR c.lon IS NULL THEN 0.0
                ELSE 2.5 * exp(-pow(2 * 6371.0 * asin(sqrt(least(greatest(
              pow(sin(radians(c.lat - q.lat) / 2), 2)
              + cos(radians(q.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - q.lon) / 2), 2), 0), 1))), 2) / 8) END
         + 1.5 * exp(-pow(least(abs(q.h - c.h), 24 - abs(q.h - c.h)), 2) / 32)
         + (q.wd = c.wd)::INT AS sim
  FROM split q JOIN split c
    ON c.split = 'train' AND c.y IS NOT NULL AND c.start_dt < q.start_dt
  WHERE q.split = 'replay'
),
analog_top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY q_rk ORDER BY round(sim, 9) DESC, c_start DESC, c_rk) AS pos
    FROM analog_pairs) WHERE pos <= 5
),
analog_est AS (
  SELECT q_rk, sum(sim * c_y) / sum(sim) AS estimate, sum(sim) AS sw, count(*) AS support,
         list(c_rk ORDER BY pos) AS analog_ids, count(*) FILTER (WHERE c_cause = q_cause) AS same_cause
  FROM analog_top GROUP BY q_rk
),
analog_sum AS (
  SELECT q.row_key, e.estimate,
         sqrt((SELECT sum(t.sim * pow(t.c_y - e.estimate, 2)) FROM analog_top t WHERE t.q_rk = q.row_key) / e.sw) AS spread,
         coalesce(e.support, 0)::INT AS support, coalesce(e.analog_ids, []::VARCHAR[]) AS analog_ids,
         coalesce(e.same_cause, 0)::INT AS same_cause
  FROM split q LEFT JOIN analog_est e ON e.q_rk = q.row_key
  WHERE q.split = 'replay'
),
blended AS (
  SELECT s.*, a.estimate, a.spread, a.support, a.analog_ids, a.same_cause, s.signal AS base,
    CASE WHEN a.support = 0 THEN 0.0 ELSE least(0.10,
      least(1.0, a.support / 5.0) * (1 / (1 + pow(a.spread / greatest(a.estimate, 1.0), 2)))
      * CASE WHEN a.support < 3 THEN 0.5 ELSE 1.0 END) END AS w
  FROM split s JOIN analog_sum a USING (row_key)
),
scored AS (
  SELECT *, CASE WHEN base IS NULL THEN NULL WHEN support = 0 THEN greatest(0.0, base)
                 ELSE greatest(0.0, w * estimate + (1 - w) * base) END AS predicted
  FROM blended
),
plan_rows AS (
  SELECT *, CAST(start_dt AS DATE) AS slice, predicted * population_exposure AS score
  FROM scored WHERE y IS NOT NULL AND predicted IS NOT NULL {plan_filter}
),
plan_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY slice ORDER BY score DESC, row_key) AS rank,
         row_number() OVER (PARTITION BY slice ORDER BY row_key) AS u_rank,
         count(*) OVER (PARTITION BY slice) AS slice_n
  FROM plan_rows
),
plan AS (
  SELECT *,
    CASE WHEN rank <= least(slice_n, 12) THEN 1 + least(3, greatest(0, (12 - least(slice_n, 12)) - 3 * (rank - 1))) ELSE 0 END AS officers,
    CASE WHEN u_rank <= least(slice_n, 12) THEN 1 + least(3, greatest(0, (12 - least(slice_n, 12)) - 3 * (u_rank - 1))) ELSE 0 END AS u_officers
  FROM plan_ranked
),
allocs AS (
  SELECT m.mode, p.row_key, p.slice, p.y AS outcome, p.observed, p.population_exposure,
         CASE m.mode WHEN 'none' THEN 0 WHEN 'uniform' THEN p.u_officers ELSE p.officers END AS officers
  FROM plan p, (VALUES ('none'), ('uniform'), ('system')) m(mode)
),
mitig AS (
  SELECT *, outcome * (1 - 0.35 * (1 - exp(-officers / 2.0))) AS mitigated FROM allocs
),
lift_modes AS (
  SELECT mode, sum(mitigated / 60 * population_exposure) FILTER (WHERE observed = 1) AS vh,
         avg(mitigated) FILTER (WHERE observed = 1) AS clearance_min
  FROM mitig GROUP BY mode
),
