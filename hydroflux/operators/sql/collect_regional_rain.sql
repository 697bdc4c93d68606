-- Wide wall-clock rain per network for the calendar dates from five days before its latest label date.
WITH hr AS (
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
), last AS (SELECT network_id, max(CAST(ts_local AS DATE)) AS last FROM hr GROUP BY network_id),
win AS (
  SELECT hr.* FROM hr JOIN last USING (network_id)
  WHERE CAST(ts_local AS DATE) >= last.last - INTERVAL 5 DAY AND CAST(ts_local AS DATE) <= last.last
)
SELECT network_id, ts_local,
  max(precip) FILTER (WHERE slot = 1) AS precip_1, max(precip) FILTER (WHERE slot = 2) AS precip_2,
  max(precip) FILTER (WHERE slot = 3) AS precip_3, max(precip) FILTER (WHERE slot = 4) AS precip_4
FROM win GROUP BY network_id, ts_local
