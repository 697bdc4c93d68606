-- Forecast rain per network and UTC hour from the latest issue with an entry starting in that hour.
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
