-- Typed usable incident rows numbered per id in order of raw values (DuckDB).
clean_events AS (
  SELECT
    c_id || ':' || row_number() OVER (PARTITION BY c_id ORDER BY
      id ASC NULLS LAST, event_type ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
      endlatitude ASC NULLS LAST, endlongitude ASC NULLS LAST, address ASC NULLS LAST, end_address ASC NULLS LAST,
      event_cause ASC NULLS LAST, requires_road_closure ASC NULLS LAST, start_datetime ASC NULLS LAST,
      end_datetime ASC NULLS LAST, status ASC NULLS LAST, authenticated ASC NULLS LAST,
      modified_datetime ASC NULLS LAST, description ASC NULLS LAST, veh_type ASC NULLS LAST, veh_no ASC NULLS LAST,
      corridor ASC NULLS LAST, priority ASC NULLS LAST, cargo_material ASC NULLS LAST, created_date ASC NULLS LAST,
      route_path ASC NULLS LAST, police_station ASC NULLS LAST, closed_datetime ASC NULLS LAST,
      resolved_datetime ASC NULLS LAST, zone ASC NULLS LAST, junction ASC NULLS LAST) AS row_key,
    c_id AS event_id,
    cause_ok AS event_cause,
    CASE WHEN c_type IN ('planned', 'unplanned') THEN c_type
         WHEN cause_ok IN ('construction','public_event','procession','vip_movement','protest') THEN 'planned'
         ELSE 'unplanned' END AS event_type,
    CASE WHEN c_priority IN ('High', 'Low') THEN c_priority ELSE 'Low' END AS priority,
    CASE WHEN c_status IN ('active', 'resolved', 'closed') THEN c_status END AS status,
    coalesce(c_closure = 'TRUE', false) AS requires_road_closure,
    coalesce(c_auth = 'yes', false) AS authenticated,
    CASE WHEN good_coords THEN lat0 END AS lat,
    CASE WHEN good_coords THEN lon0 END AS lon,
    CASE WHEN coalesce(elat0 = 0 AND elon0 = 0, false) THEN NULL ELSE elat0 END AS end_lat,
    CASE WHEN coalesce(elat0 = 0 AND elon0 = 0, false) THEN NULL ELSE elon0 END AS end_lon,
    ({nullclean:corridor}) AS corridor,
    ({nullclean:zone}) AS zone,
    ({nullclean:junction}) AS junction,
    ({nullclean:police_station}) AS police_station,
    ({nullclean:cargo_material}) AS cargo_material,
    ({nullclean:address}) AS address,
    CASE WHEN c_veh IN ('bmtc_bus','heavy_vehicle','lcv','others','private_bus','private_car','truck',
        'ksrtc_bus','taxi','auto') THEN c_veh END AS veh_type,
    start_dt, end_dt, resolved_dt, closed_dt, created_dt, src_pos
  FROM flagged
  WHERE c_id IS NOT NULL AND start_dt IS NOT NULL
),
