-- Rating in force against each distinct published point with a flow.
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
), pts AS (
  SELECT DISTINCT site_id, indep AS stage, dep AS flow FROM official_ratings WHERE dep IS NOT NULL
), est AS (
  SELECT pts.site_id, pts.stage, pts.flow,
    CASE WHEN pts.stage IS NULL OR pts.stage <= 0 THEN 0.0
         WHEN pts.stage <= p.breakpoint THEN p.low_a * pow(pts.stage, p.low_b)
         WHEN p.high_a * pow(p.breakpoint, p.high_b) = 0 THEN p.high_a * pow(pts.stage, p.high_b)
         ELSE p.high_a * pow(pts.stage, p.high_b) * (p.low_a * pow(p.breakpoint, p.low_b))
              / (p.high_a * pow(p.breakpoint, p.high_b)) END AS est
  FROM pts JOIN params p ON pts.site_id = p.site_id
)
SELECT site_id, stage, flow, est, CASE WHEN flow <> 0 THEN (est - flow) / flow END AS rel_diff FROM est
