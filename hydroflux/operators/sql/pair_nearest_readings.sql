-- Each flow with the stage of its site measured nearest in time, at most 15 minutes away.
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
), flows AS (
  SELECT network_id, site_id, ts, value AS flow FROM measures WHERE value > 0 AND series LIKE '%\_flow' ESCAPE '\'
), stages AS (
  SELECT site_id, ts AS stage_ts, value AS stage FROM measures WHERE value > 0 AND series LIKE '%\_height' ESCAPE '\'
)
SELECT f.*, stage_ts, stage, (epoch_us(stage_ts) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM flows f JOIN stages s ON s.site_id = f.site_id
  AND s.stage_ts BETWEEN f.ts - INTERVAL 15 MINUTE AND f.ts + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY f.site_id, ts ORDER BY abs(epoch_us(stage_ts) - epoch_us(ts)), stage_ts) = 1
