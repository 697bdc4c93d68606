-- Storms per network, with the start value, the peak and the hours to the peak of four gauge series.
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
), rain AS (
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
), wet AS (
  SELECT network_id, ts, avg(precip) AS mm FROM rain GROUP BY ALL HAVING avg(precip) > 0
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 7 HOUR THEN 0 ELSE 1 END AS first FROM wet
  WINDOW w AS (PARTITION BY network_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY network_id ORDER BY ts) AS storm FROM marked
), storms AS (
  SELECT network_id, min(ts) AS storm_start, max(ts) AS storm_end, sum(mm) AS rain_mm,
         lead(min(ts)) OVER (PARTITION BY network_id ORDER BY min(ts)) AS next_start
  FROM numbered GROUP BY network_id, storm
), long AS (
  SELECT network_id, ts, unnest(['midstream_flow', 'rated_height', 'lake_height', 'outlet_flow']) AS series,
         unnest([midstream_flow, rated_height, lake_height, outlet_flow]) AS value
  FROM gauges
), starts AS (
  SELECT s.*, g.series, g.value AS start_value FROM storms s JOIN long g ON g.network_id = s.network_id AND g.ts = s.storm_start
), peaks AS (
  SELECT s.network_id, s.storm_start, s.series, max(g.value) AS peak_value
  FROM starts s JOIN long g ON g.network_id = s.network_id AND g.series = s.series AND g.ts >= s.storm_start
    AND g.ts <= s.storm_end + INTERVAL 72 HOUR AND (s.next_start IS NULL OR g.ts < s.next_start)
  GROUP BY ALL
)
SELECT s.network_id, s.storm_start, s.series, s.storm_end, s.rain_mm, s.start_value, p.peak_value,
       (SELECT CAST(min(date_diff('hour', s.storm_start, g.ts)) AS INTEGER) FROM long g
        WHERE g.network_id = s.network_id AND g.series = s.series AND g.ts >= s.storm_start
          AND g.ts <= s.storm_end + INTERVAL 72 HOUR AND (s.next_start IS NULL OR g.ts < s.next_start)
          AND g.value >= p.peak_value - abs(p.peak_value) * 1e-9) AS hours_to_peak
FROM starts s JOIN peaks p USING (network_id, storm_start, series)
