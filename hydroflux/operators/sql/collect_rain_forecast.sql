-- Entries of each network's latest good forecast payload.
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
), good AS (
  SELECT network_id, fetch_id, row_number() OVER (PARTITION BY network_id ORDER BY issued_at DESC, fetch_id DESC) AS rn
  FROM forecast_payloads
  WHERE json_valid(body) AND json_type(body, '$.properties.quantitativePrecipitation.values') = 'ARRAY'
)
SELECT d.network_id, d.fetch_id, d.valid_start AS ts, d.precip_mm AS precip_expected_mm
FROM d JOIN good g ON d.fetch_id = g.fetch_id WHERE g.rn = 1
