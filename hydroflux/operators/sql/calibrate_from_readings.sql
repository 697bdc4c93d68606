-- Two-branch rating per catalogued site from current valid readings with stage and flow at the same instant.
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
), pairs AS (
  SELECT network_id, site_id, ts,
         max(value) FILTER (WHERE series LIKE '%\_height' ESCAPE '\') AS stage,
         max(value) FILTER (WHERE series LIKE '%\_flow' ESCAPE '\') AS flow
  FROM lm GROUP BY network_id, site_id, ts
  HAVING stage > 0 AND flow > 0
), breaks AS (SELECT network_id, site_id, median(stage) AS breakpoint, count(*) AS pairs FROM pairs GROUP BY ALL),
seg AS (
  SELECT p.*, CASE WHEN p.stage <= b.breakpoint THEN 'low' ELSE 'high' END AS segment
  FROM pairs p JOIN breaks b USING (network_id, site_id)
), fit AS (
  SELECT network_id, site_id, segment, count(*) AS n, regr_slope(ln(flow), ln(stage)) AS slope,
         regr_intercept(ln(flow), ln(stage)) AS intercept, min(stage) < max(stage) AS spread
  FROM seg GROUP BY ALL
)
SELECT b.network_id, b.site_id, b.breakpoint,
  max(CASE WHEN f.segment = 'low' AND f.n >= 2 AND f.spread THEN exp(f.intercept) END) AS low_a,
  max(CASE WHEN f.segment = 'low' AND f.n >= 2 AND f.spread THEN f.slope END) AS low_b,
  max(CASE WHEN f.segment = 'high' AND f.n >= 2 AND f.spread THEN exp(f.intercept) END) AS high_a,
  max(CASE WHEN f.segment = 'high' AND f.n >= 2 AND f.spread THEN f.slope END) AS high_b,
  b.pairs,
  coalesce(max(CASE WHEN f.segment = 'low' THEN f.n END), 0) AS low_pairs,
  coalesce(max(CASE WHEN f.segment = 'high' THEN f.n END), 0) AS high_pairs
FROM breaks b LEFT JOIN fit f USING (network_id, site_id)
GROUP BY b.network_id, b.site_id, b.breakpoint, b.pairs
