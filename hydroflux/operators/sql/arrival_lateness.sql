-- Per site, code and UTC date: rows landed, rows over 24 h late, largest delay, revised readings.
WITH rows AS (
  SELECT site_id, param_code, ts, loaded_at,
         (epoch_us(loaded_at) - epoch_us(ts)) / 3600000000.0 AS delay
  FROM gauge_readings
  WHERE ts >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), per_key AS (
  SELECT site_id, param_code, ts, count(*) AS landed, count(*) FILTER (WHERE delay > 24) AS late_rows,
         max(delay) AS max_delay, count(DISTINCT loaded_at) > 1 AS revised
  FROM rows GROUP BY ALL
)
SELECT site_id, param_code, CAST(timezone('UTC', ts) AS DATE) AS utc_date,
       sum(landed)::BIGINT AS landed, sum(late_rows)::BIGINT AS late_rows,
       max(max_delay) AS max_delay_hours, count(*) FILTER (WHERE revised) AS revised_keys
FROM per_key GROUP BY ALL
