-- Both fitted branches at 200 evenly spaced stages over each site's pair stage range.
WITH cal AS (
WITH d AS (
WITH good AS (
  SELECT fetch_id, site_id,
         json_transform(json_extract(body, '$.value.timeSeries'),
           '[{"variable": {"variableCode": [{"value": "VARCHAR"}]},
              "values": [{"value": [{"dateTime": "VARCHAR", "value": "VARCHAR"}]}]}]') AS series
  FROM gauge_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.value.timeSeries') = 'ARRAY'
), elements AS (
  SELECT fetch_id, site_id, unnest(series) AS el, unnest(range(len(series))) AS idx FROM good
), coded AS (
  SELECT fetch_id, site_id, idx, el.variable.variableCode[1]."value" AS param_code,
         el."values"[1]."value" AS entries
  FROM elements
), last_of_code AS (
  SELECT * FROM coded
  WHERE param_code IS NOT NULL
  QUALIFY idx = max(idx) OVER (PARTITION BY fetch_id, param_code)
), entries AS (
  SELECT fetch_id, site_id, param_code, unnest(entries) AS e, unnest(range(len(entries))) AS pos FROM last_of_code
)
SELECT fetch_id, site_id, param_code, CAST(pos AS INTEGER) AS pos, CAST(e."dateTime" AS TIMESTAMPTZ) AS ts,
       TRY_CAST(e."value" AS DOUBLE) AS value
FROM entries
), fetched AS (
  SELECT d.*, p.fetched_at FROM d JOIN gauge_payloads p ON d.fetch_id = p.fetch_id
  WHERE d.param_code IN ('00060', '00065') AND d.ts IS NOT NULL
), latest AS (
  SELECT * FROM fetched
  QUALIFY row_number() OVER (PARTITION BY site_id, param_code, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
), pairs AS (
  SELECT site_id, ts, max(CASE WHEN param_code = '00065' THEN value END) AS stage,
         max(CASE WHEN param_code = '00060' THEN value END) AS flow
  FROM latest GROUP BY site_id, ts
  HAVING max(CASE WHEN param_code = '00065' THEN value END) > 0 AND max(CASE WHEN param_code = '00060' THEN value END) > 0
)
, breaks AS (SELECT site_id, median(stage) AS breakpoint, count(*) AS pairs FROM pairs GROUP BY site_id),
seg AS (
  SELECT p.*, b.breakpoint, CASE WHEN p.stage <= b.breakpoint THEN 'low' ELSE 'high' END AS segment
  FROM pairs p JOIN breaks b USING (site_id)
), fit AS (
  SELECT site_id, segment, count(*) AS n, regr_slope(ln(flow), ln(stage)) AS slope,
         regr_intercept(ln(flow), ln(stage)) AS intercept, min(stage) < max(stage) AS spread
  FROM seg GROUP BY site_id, segment
)
SELECT b.site_id, b.breakpoint,
  max(CASE WHEN f.segment = 'low' AND f.n >= 2 AND f.spread THEN exp(f.intercept) END) AS low_a,
  max(CASE WHEN f.segment = 'low' AND f.n >= 2 AND f.spread THEN f.slope END) AS low_b,
  max(CASE WHEN f.segment = 'high' AND f.n >= 2 AND f.spread THEN exp(f.intercept) END) AS high_a,
  max(CASE WHEN f.segment = 'high' AND f.n >= 2 AND f.spread THEN f.slope END) AS high_b,
  b.pairs,
  coalesce(max(CASE WHEN f.segment = 'low' THEN f.n END), 0) AS low_pairs,
  coalesce(max(CASE WHEN f.segment = 'high' THEN f.n END), 0) AS high_pairs
FROM breaks b LEFT JOIN fit f USING (site_id)
GROUP BY b.site_id, b.breakpoint, b.pairs
), d AS (
WITH good AS (
  SELECT fetch_id, site_id,
         json_transform(json_extract(body, '$.value.timeSeries'),
           '[{"variable": {"variableCode": [{"value": "VARCHAR"}]},
              "values": [{"value": [{"dateTime": "VARCHAR", "value": "VARCHAR"}]}]}]') AS series
  FROM gauge_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.value.timeSeries') = 'ARRAY'
), elements AS (
  SELECT fetch_id, site_id, unnest(series) AS el, unnest(range(len(series))) AS idx FROM good
), coded AS (
  SELECT fetch_id, site_id, idx, el.variable.variableCode[1]."value" AS param_code,
         el."values"[1]."value" AS entries
  FROM elements
), last_of_code AS (
  SELECT * FROM coded
  WHERE param_code IS NOT NULL
  QUALIFY idx = max(idx) OVER (PARTITION BY fetch_id, param_code)
), entries AS (
  SELECT fetch_id, site_id, param_code, unnest(entries) AS e, unnest(range(len(entries))) AS pos FROM last_of_code
)
SELECT fetch_id, site_id, param_code, CAST(pos AS INTEGER) AS pos, CAST(e."dateTime" AS TIMESTAMPTZ) AS ts,
       TRY_CAST(e."value" AS DOUBLE) AS value
FROM entries
), fetched AS (
  SELECT d.*, p.fetched_at FROM d JOIN gauge_payloads p ON d.fetch_id = p.fetch_id
  WHERE d.param_code IN ('00060', '00065') AND d.ts IS NOT NULL
), latest AS (
  SELECT * FROM fetched
  QUALIFY row_number() OVER (PARTITION BY site_id, param_code, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
), pairs AS (
  SELECT site_id, ts, max(CASE WHEN param_code = '00065' THEN value END) AS stage,
         max(CASE WHEN param_code = '00060' THEN value END) AS flow
  FROM latest GROUP BY site_id, ts
  HAVING max(CASE WHEN param_code = '00065' THEN value END) > 0 AND max(CASE WHEN param_code = '00060' THEN value END) > 0
)
, ranges AS (SELECT site_id, min(stage) AS lo, max(stage) AS hi FROM pairs GROUP BY site_id),
grid AS (SELECT c.*, r.lo, r.hi, unnest(range(200)) AS i FROM cal c JOIN ranges r USING (site_id))
SELECT site_id, CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 199.0 AS stage,
       low_a * pow(lo + i * (hi - lo) / 199.0, low_b) AS low_flow,
       high_a * pow(lo + i * (hi - lo) / 199.0, high_b) AS high_flow
FROM grid
