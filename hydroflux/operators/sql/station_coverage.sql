-- Per catalogued site, gauge code and UTC date: rows landed, current valid readings, hours covered, last landing.
WITH rows AS (
  SELECT r.site_id, r.param_code, r.ts, r.loaded_at,
         CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS v
  FROM gauge_readings r
  WHERE r.site_id IN (SELECT site_id FROM gauge_sites) AND r.param_code IN ('00060', '00065')
    AND r.ts >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND r.ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, param_code, ts
             ORDER BY loaded_at DESC, (v IS NOT NULL) DESC, v DESC NULLS LAST) AS rn
  FROM rows
), valid AS (
  SELECT site_id, param_code, CAST(timezone('UTC', ts) AS DATE) AS utc_date,
         date_trunc('hour', timezone('UTC', ts)) AS hour
  FROM ranked WHERE rn = 1 AND v IS NOT NULL AND v <> -999999
), landed AS (
  SELECT site_id, param_code, CAST(timezone('UTC', ts) AS DATE) AS utc_date,
         count(*) AS landed, max(loaded_at) AS last_loaded
  FROM rows GROUP BY ALL
), cov AS (
  SELECT site_id, param_code, utc_date, count(*) AS readings, count(DISTINCT hour) AS hours
  FROM valid GROUP BY ALL
)
SELECT l.site_id, l.param_code, l.utc_date, l.landed,
       coalesce(c.readings, 0) AS readings, coalesce(c.hours, 0) AS hours, l.last_loaded
FROM landed l LEFT JOIN cov c USING (site_id, param_code, utc_date)
