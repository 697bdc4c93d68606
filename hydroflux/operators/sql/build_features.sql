-- Hourly feature table per network: grid hours with at least one anchor stage.
WITH gauges AS (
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
  SELECT network_id, role || CASE param_code WHEN '00060' THEN '_flow' ELSE '_height' END AS series,
         date_trunc('hour', timezone('UTC', ts)) AS ts, v AS value
  FROM ranked WHERE rn = 1 AND v IS NOT NULL AND v <> -999999
), wide AS (
  SELECT network_id, ts,
       avg(value) FILTER (WHERE series = 'headwater_flow') AS headwater_flow,
       avg(value) FILTER (WHERE series = 'headwater_height') AS headwater_height,
       avg(value) FILTER (WHERE series = 'tributary_flow') AS tributary_flow,
       avg(value) FILTER (WHERE series = 'tributary_height') AS tributary_height,
       avg(value) FILTER (WHERE series = 'midstream_flow') AS midstream_flow,
       avg(value) FILTER (WHERE series = 'midstream_height') AS midstream_height,
       avg(value) FILTER (WHERE series = 'rated_flow') AS rated_flow,
       avg(value) FILTER (WHERE series = 'rated_height') AS rated_height,
       avg(value) FILTER (WHERE series = 'lake_flow') AS lake_flow,
       avg(value) FILTER (WHERE series = 'lake_height') AS lake_height,
       avg(value) FILTER (WHERE series = 'outlet_flow') AS outlet_flow,
       avg(value) FILTER (WHERE series = 'outlet_height') AS outlet_height
  FROM lm GROUP BY network_id, ts
), bounds AS (SELECT network_id, min(ts) AS lo, max(ts) AS hi FROM wide GROUP BY network_id),
grid AS (SELECT network_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds)
SELECT g.network_id, g.ts, w.headwater_flow, w.headwater_height, w.tributary_flow, w.tributary_height, w.midstream_flow, w.midstream_height, w.rated_flow, w.rated_height, w.lake_flow, w.lake_height, w.outlet_flow, w.outlet_height
FROM grid g LEFT JOIN wide w ON g.network_id = w.network_id AND g.ts = w.ts
), fc AS (
WITH d AS (
WITH good AS (
  SELECT fetch_id, network_id, issued_at,
         CAST(json_extract(body, '$.properties.quantitativePrecipitation.values')
              AS STRUCT(validTime VARCHAR, value DOUBLE)[]) AS v
  FROM forecast_payloads
  WHERE json_valid(body) AND json_type(body, '$.properties.quantitativePrecipitation.values') = 'ARRAY'
), e AS (
  SELECT fetch_id, network_id, issued_at, unnest(v) AS e, unnest(range(len(v))) AS pos FROM good
)
SELECT fetch_id, network_id, issued_at, CAST(pos AS INTEGER) AS pos,
       timezone('UTC', CAST(split_part(e.validTime, '/', 1) AS TIMESTAMPTZ)) AS valid_start,
       CAST(coalesce(TRY_CAST(nullif(regexp_extract(split_part(e.validTime, '/', 2), 'P(\d+)D', 1), '') AS INTEGER), 0) * 24
            + coalesce(TRY_CAST(nullif(regexp_extract(split_part(e.validTime, '/', 2), 'T(\d+)H', 1), '') AS INTEGER), 0)
            AS INTEGER) AS duration_hours,
       e.value AS precip_mm
FROM e
), per_issue AS (
  SELECT network_id, date_trunc('hour', valid_start) AS ts, fetch_id, issued_at, sum(coalesce(precip_mm, 0.0)) AS mm
  FROM d GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY network_id, ts ORDER BY issued_at DESC, fetch_id DESC) AS rn FROM per_issue
)
SELECT network_id, ts, mm AS precip_expected_mm, fetch_id FROM ranked WHERE rn = 1
), hr AS (
WITH d AS (
WITH good AS (
  SELECT fetch_id, location_id, fetched_at,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) AS p
  FROM rain_payloads
  WHERE json_valid(body) AND json_type(body, '$.hourly.time') = 'ARRAY'
    AND json_type(body, '$.hourly.precipitation') = 'ARRAY'
), e AS (
  SELECT fetch_id, location_id, fetched_at, p, unnest(t) AS label, unnest(range(len(t))) AS pos FROM good
)
SELECT fetch_id, location_id, fetched_at, CAST(pos AS INTEGER) AS pos, CAST(label AS TIMESTAMP) AS ts_local,
       p[pos + 1] AS precip
FROM e
), per_download AS (
  SELECT d.location_id, d.ts_local, d.fetch_id, d.fetched_at, sum(d.precip) AS precip
  FROM d JOIN rain_sites s ON d.location_id = s.location_id
  WHERE d.precip IS NOT NULL GROUP BY ALL
), chosen AS (
  SELECT location_id, ts_local, precip FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, ts_local ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM per_download) WHERE rn = 1
), bounds AS (SELECT location_id, min(ts_local) AS lo, max(ts_local) AS hi FROM chosen GROUP BY location_id),
grid AS (SELECT location_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts_local FROM bounds)
SELECT s.network_id, g.location_id, s.slot, g.ts_local, coalesce(c.precip, 0.0) AS precip
FROM grid g JOIN rain_sites s ON g.location_id = s.location_id
LEFT JOIN chosen c ON g.location_id = c.location_id AND g.ts_local = c.ts_local
), rain_wide AS (
  SELECT network_id, ts_local AS ts,
         max(precip) FILTER (WHERE slot = 1) AS precip_1,
         max(precip) FILTER (WHERE slot = 2) AS precip_2,
         max(precip) FILTER (WHERE slot = 3) AS precip_3,
         max(precip) FILTER (WHERE slot = 4) AS precip_4
  FROM hr GROUP BY network_id, ts_local
), params AS (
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
), prof AS (
  SELECT n.network_id, coalesce(n.crest_ft, 911.0) AS crest,
         EXISTS (SELECT 1 FROM gauge_sites s WHERE s.network_id = n.network_id AND s.role = 'lake') AS has_lake
  FROM networks n
), base AS (
  SELECT g.*, coalesce(fc.precip_expected_mm, 0.0) AS precip_expected_mm,
         coalesce(r.precip_1, 0.0) AS precip_1,
         coalesce(r.precip_2, 0.0) AS precip_2,
         coalesce(r.precip_3, 0.0) AS precip_3,
         coalesce(r.precip_4, 0.0) AS precip_4,
         p.breakpoint, p.low_a, p.low_b, p.high_a, p.high_b,
         coalesce(pr.crest, 911.0) AS crest, coalesce(pr.has_lake, false) AS has_lake
  FROM gauges g
  LEFT JOIN fc ON g.network_id = fc.network_id AND g.ts = fc.ts
  LEFT JOIN rain_wide r ON g.network_id = r.network_id AND g.ts = r.ts
  LEFT JOIN params p ON g.network_id = p.network_id
  LEFT JOIN prof pr ON g.network_id = pr.network_id
), grid AS (
  SELECT network_id, ts, headwater_flow, headwater_height, tributary_flow, tributary_height, midstream_flow, midstream_height, rated_flow, rated_height, lake_flow, lake_height, outlet_flow, outlet_height,
         precip_expected_mm, precip_1, precip_2, precip_3, precip_4,
         CAST(dayofyear(ts) AS INTEGER) AS day_of_year, sin(2 * pi() * dayofyear(ts) / 365.0) AS seasonal_cycle,
         sum(precip_expected_mm) OVER (w ROWS BETWEEN 71 PRECEDING AND CURRENT ROW) AS precip_expected_mm_saturation,
         sum(precip_1) OVER (w ROWS BETWEEN 71 PRECEDING AND CURRENT ROW) AS precip_1_saturation,
         sum(precip_2) OVER (w ROWS BETWEEN 71 PRECEDING AND CURRENT ROW) AS precip_2_saturation,
         sum(precip_3) OVER (w ROWS BETWEEN 71 PRECEDING AND CURRENT ROW) AS precip_3_saturation,
         sum(precip_4) OVER (w ROWS BETWEEN 71 PRECEDING AND CURRENT ROW) AS precip_4_saturation,
         lag(headwater_height, 3) OVER w AS headwater_height_3h_ago,
         lag(headwater_height, 6) OVER w AS headwater_height_6h_ago,
         lag(tributary_flow, 3) OVER w AS tributary_flow_3h_ago,
         lag(tributary_flow, 6) OVER w AS tributary_flow_6h_ago,
         coalesce(headwater_height - lag(headwater_height, 1) OVER w, 0.0) AS headwater_trend,
         CASE WHEN NOT has_lake THEN 0.0 WHEN lake_height IS NULL THEN NULL
              ELSE greatest(crest - lake_height, 0.0) END AS lake_headroom,
         CASE WHEN breakpoint IS NULL THEN NULL
              WHEN rated_height IS NULL OR rated_height <= 0 THEN 0.0
              WHEN rated_height <= breakpoint THEN low_a * pow(rated_height, low_b)
              WHEN high_a * pow(breakpoint, high_b) = 0 THEN high_a * pow(rated_height, high_b)
              ELSE high_a * pow(rated_height, high_b) * (low_a * pow(breakpoint, low_b))
                   / (high_a * pow(breakpoint, high_b)) END AS rated_flow_est
  FROM base
  WINDOW w AS (PARTITION BY network_id ORDER BY ts)
), features AS (
  SELECT * FROM grid WHERE rated_height IS NOT NULL OR outlet_height IS NOT NULL
)
SELECT * FROM features
