-- Keyed readings table: latest revision per (site, code, ts) and its number of distinct landings.
WITH rows AS (
  SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM gauge_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, param_code, ts
             ORDER BY loaded_at DESC, (v IS NOT NULL) DESC, v DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn,
         count(DISTINCT loaded_at) OVER (PARTITION BY site_id, param_code, ts) AS versions
  FROM rows
)
SELECT site_id, param_code, ts, v AS value, qualifier, loaded_at, versions
FROM ranked WHERE rn = 1
