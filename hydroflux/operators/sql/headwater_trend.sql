-- Hour-to-hour change of headwater stage, 0 where either side is missing.
WITH t AS (
WITH rows AS (
  SELECT r.site_id, r.param_code, r.ts, r.loaded_at,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS v,
         s.network_id, s.role
  FROM gauge_readings r JOIN gauge_sites s ON r.site_id = s.site_id
  WHERE s.role <> 'other' AND r.param_code IN ('00060', '00065')
    AND r.ts >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND r.ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, param_code, ts
             ORDER BY loaded_at DESC, (v IS NOT NULL) DESC, v DESC NULLS LAST) AS rn
  FROM rows
)
, lm AS (
  SELECT network_id, role || CASE param_code WHEN '00060' THEN '_flow' ELSE '_height' END AS series,
         date_trunc('hour', timezone('UTC', ts)) AS ts, v AS value
  FROM ranked WHERE rn = 1 AND v IS NOT NULL AND v <> -999999
), wide AS (
  SELECT network_id, ts,
       avg(value) FILTER (WHERE series = 'headwater_flow') AS headwater_flow,
       avg(value) FILTER (WHERE series = 'headwater_height') AS headwater_height,
       avg(value) FILTER (WHERE series = 'tributary_flow') AS tributary_flow,
       avg(value) FILTER (WHERE series = 'tributary_height') AS tributary_height,
       avg(value) FILTER (WHERE series = 'midstream_flow') AS midstream_flow,
       avg(value) FILTER (WHERE series = 'midstream_height') AS midstream_height,
       avg(value) FILTER (WHERE series = 'rated_flow') AS rated_flow,
       avg(value) FILTER (WHERE series = 'rated_height') AS rated_height,
       avg(value) FILTER (WHERE series = 'lake_flow') AS lake_flow,
       avg(value) FILTER (WHERE series = 'lake_height') AS lake_height,
       avg(value) FILTER (WHERE series = 'outlet_flow') AS outlet_flow,
       avg(value) FILTER (WHERE series = 'outlet_height') AS outlet_height
  FROM lm GROUP BY network_id, ts
), bounds AS (SELECT network_id, min(ts) AS lo, max(ts) AS hi FROM wide GROUP BY network_id),
grid AS (SELECT network_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds)
SELECT g.network_id, g.ts, w.headwater_flow, w.headwater_height, w.tributary_flow, w.tributary_height, w.midstream_flow, w.midstream_height, w.rated_flow, w.rated_height, w.lake_flow, w.lake_height, w.outlet_flow, w.outlet_height
FROM grid g LEFT JOIN wide w ON g.network_id = w.network_id AND g.ts = w.ts
)
SELECT network_id, ts,
  coalesce(headwater_height - lag(headwater_height, 1) OVER (PARTITION BY network_id ORDER BY ts), 0.0) AS headwater_trend
FROM t
