-- Flow estimate of every valid rated-site stage reading under the site's rating in force.
WITH params AS (
WITH files AS (
  SELECT site_id,
    CASE WHEN json_valid(body) AND json_type(body, '$.low_flow.A') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(body, '$.low_flow.B') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(body, '$.high_flow.A') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(body, '$.high_flow.B') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN true ELSE false END AS ok,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.piecewise_breakpoint') AS DOUBLE) END AS bp,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.low_flow.A') AS DOUBLE) END AS la,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.low_flow.B') AS DOUBLE) END AS lb,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.high_flow.A') AS DOUBLE) END AS ha,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.high_flow.B') AS DOUBLE) END AS hb
  FROM rating_params
)
SELECT s.site_id, s.network_id,
  CASE WHEN coalesce(f.ok, false) THEN coalesce(f.bp, 2.5) ELSE 2.5 END AS breakpoint,
  CASE WHEN coalesce(f.ok, false) THEN f.la ELSE 38.5 END AS low_a,
  CASE WHEN coalesce(f.ok, false) THEN f.lb ELSE 1.85 END AS low_b,
  CASE WHEN coalesce(f.ok, false) THEN f.ha ELSE 42.0 END AS high_a,
  CASE WHEN coalesce(f.ok, false) THEN f.hb ELSE 2.1 END AS high_b,
  coalesce(f.ok, false) AS from_file
FROM gauge_sites s LEFT JOIN files f ON s.site_id = f.site_id
WHERE s.role = 'rated'
), lm AS (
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
)
SELECT lm.network_id, lm.site_id, lm.ts, lm.value AS stage,
  CASE WHEN lm.value IS NULL OR lm.value <= 0 THEN 0.0
       WHEN lm.value <= p.breakpoint THEN p.low_a * pow(lm.value, p.low_b)
       WHEN p.high_a * pow(p.breakpoint, p.high_b) = 0 THEN p.high_a * pow(lm.value, p.high_b)
       ELSE p.high_a * pow(lm.value, p.high_b) * (p.low_a * pow(p.breakpoint, p.low_b))
            / (p.high_a * pow(p.breakpoint, p.high_b)) END AS flow_est
FROM lm JOIN params p ON lm.site_id = p.site_id
WHERE lm.series = 'rated_height'
