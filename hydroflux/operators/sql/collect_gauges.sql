-- Wide table at exact reading instants over each network's trailing five days.
WITH lm AS (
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
SELECT network_id, site_id,
       role || CASE param_code WHEN '00060' THEN '_flow' ELSE '_height' END AS series,
       timezone('UTC', ts) AS ts, v AS value
FROM ranked
WHERE rn = 1 AND v IS NOT NULL AND v <> -999999
), latest AS (SELECT network_id, max(ts) AS latest FROM lm GROUP BY network_id),
win AS (
  SELECT lm.* FROM lm JOIN latest USING (network_id)
  WHERE lm.ts > latest.latest - INTERVAL 5 DAY AND lm.ts <= latest.latest
)
SELECT network_id, ts,

  max(value) FILTER (WHERE series = 'headwater_flow') AS headwater_flow,
  max(value) FILTER (WHERE series = 'headwater_height') AS headwater_height,
  max(value) FILTER (WHERE series = 'tributary_flow') AS tributary_flow,
  max(value) FILTER (WHERE series = 'tributary_height') AS tributary_height,
  max(value) FILTER (WHERE series = 'midstream_flow') AS midstream_flow,
  max(value) FILTER (WHERE series = 'midstream_height') AS midstream_height,
  max(value) FILTER (WHERE series = 'rated_flow') AS rated_flow,
  max(value) FILTER (WHERE series = 'rated_height') AS rated_height,
  max(value) FILTER (WHERE series = 'lake_flow') AS lake_flow,
  max(value) FILTER (WHERE series = 'lake_height') AS lake_height,
  max(value) FILTER (WHERE series = 'outlet_flow') AS outlet_flow,
  max(value) FILTER (WHERE series = 'outlet_height') AS outlet_height
FROM win GROUP BY network_id, ts
