-- Each positive pair marked low (at or below its site's median stage) or high.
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
, breaks AS (SELECT site_id, median(stage) AS breakpoint FROM pairs GROUP BY site_id),
seg AS (
  SELECT p.site_id, p.ts, p.stage, p.flow, CASE WHEN p.stage <= b.breakpoint THEN 'low' ELSE 'high' END AS segment
  FROM pairs p JOIN breaks b USING (site_id)
)
SELECT * FROM seg
