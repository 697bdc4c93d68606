-- Exact median stage per site over positive stage/flow pairs of landed readings at the same instant.
WITH measures AS (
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
), pairs AS (
  SELECT site_id, ts, max(CASE WHEN series LIKE '%height' THEN value END) AS stage, max(CASE WHEN series LIKE '%flow' THEN value END) AS flow
  FROM measures GROUP BY site_id, ts
)
SELECT site_id, median(stage) AS breakpoint, count(*) AS pairs FROM pairs WHERE stage > 0 AND flow > 0 GROUP BY site_id
