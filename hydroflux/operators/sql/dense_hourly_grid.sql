-- Every UTC hour of each network's observed range, flagged when it holds a reading.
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
  SELECT network_id, date_trunc('hour', timezone('UTC', ts)) AS ts
  FROM ranked WHERE rn = 1 AND v IS NOT NULL AND v <> -999999
), obs AS (SELECT DISTINCT network_id, ts FROM lm),
bounds AS (SELECT network_id, min(ts) AS lo, max(ts) AS hi FROM obs GROUP BY network_id),
grid AS (SELECT network_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds)
SELECT g.network_id, g.ts, (o.ts IS NOT NULL) AS observed
FROM grid g LEFT JOIN obs o ON g.network_id = o.network_id AND g.ts = o.ts
