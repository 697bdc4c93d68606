-- Per location and wall-clock label: downloads holding a value, distinct values, range, and the latest download's value.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, ts_local ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM per_download
)
SELECT location_id, ts_local, count(*) AS downloads, count(DISTINCT precip) AS distinct_values,
       min(precip) AS low, max(precip) AS high, max(CASE WHEN rn = 1 THEN precip END) AS chosen
FROM ranked GROUP BY location_id, ts_local
