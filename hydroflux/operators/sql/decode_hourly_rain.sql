-- Hourly rain downloads as one row per position of hourly.time, on the local wall clock.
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
