-- Observed rain on true UTC hours: the k-th occurrence of a wall-clock label in a download is the
-- k-th UTC hour (ascending) whose clock reading in the network's zone is that label.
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
), occ AS (
  SELECT d.*, s.network_id, s.slot, n.time_zone,
         row_number() OVER (PARTITION BY d.fetch_id, d.ts_local ORDER BY d.pos) - 1 AS k
  FROM d JOIN rain_sites s ON d.location_id = s.location_id JOIN networks n ON s.network_id = n.network_id
), cand AS (
  SELECT occ.*, t.h
  FROM occ, unnest(generate_series(occ.ts_local - INTERVAL 14 HOUR, occ.ts_local + INTERVAL 14 HOUR,
                                   INTERVAL 1 HOUR)) AS t(h)
  WHERE occ.precip IS NOT NULL AND timezone(occ.time_zone, timezone('UTC', t.h)) = occ.ts_local
), picked AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, pos ORDER BY h) - 1 AS ci,
         count(*) OVER (PARTITION BY fetch_id, pos) AS nc
  FROM cand
), per_download AS (
  SELECT network_id, location_id, slot, h AS ts, fetch_id, fetched_at, sum(precip) AS precip
  FROM picked WHERE ci = least(k, nc - 1) GROUP BY ALL
)
SELECT network_id, location_id, slot, ts, precip FROM per_download
QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
