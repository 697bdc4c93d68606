-- Instantaneous-value downloads as one row per series entry; a code repeated in one body keeps its last element.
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
