-- Runs of missing hours after an observed hour of each gauge series; open ones have no end.
WITH h AS (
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
  SELECT network_id, site_id,
         role || CASE param_code WHEN '00060' THEN '_flow' ELSE '_height' END AS series,
         timezone('UTC', ts) AS ts, v AS value
  FROM ranked WHERE rn = 1 AND v IS NOT NULL AND v <> -999999
)
SELECT network_id, site_id, series, date_trunc('hour', ts) AS ts,
       avg(value) AS mean, count(*) AS readings
FROM lm GROUP BY ALL
), gaps AS (
  SELECT network_id, site_id, series, ts, lead(ts) OVER (PARTITION BY site_id, series ORDER BY ts) AS gap_end,
         max(ts) OVER (PARTITION BY network_id) + INTERVAL 1 HOUR AS network_end
  FROM h
)
SELECT network_id, site_id, series, ts + INTERVAL 1 HOUR AS gap_start, gap_end,
       CAST(date_diff('hour', ts, coalesce(gap_end, network_end)) - 1 AS BIGINT) AS missing_hours
FROM gaps WHERE date_diff('hour', ts, coalesce(gap_end, network_end)) - 1 >= 1
