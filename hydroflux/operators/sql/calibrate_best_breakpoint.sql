-- Two-branch rating per site, split at the stage that leaves least of ln(flow) unexplained: every split tried in turn.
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
, sites AS (
  SELECT site_id, median(stage) AS middle, count(*) AS pairs, min(flow) = max(flow) AS flat, regr_syy(ln(flow), ln(stage)) AS total
  FROM pairs GROUP BY site_id
), fits AS (
  SELECT s.site_id, s.split, p.stage > s.split AS high, count(DISTINCT p.stage) AS stages,
         regr_slope(ln(p.flow), ln(p.stage)) AS b, exp(regr_intercept(ln(p.flow), ln(p.stage))) AS a,
         regr_syy(ln(p.flow), ln(p.stage)) - regr_sxy(ln(p.flow), ln(p.stage)) ** 2 / nullif(regr_sxx(ln(p.flow), ln(p.stage)), 0) AS residual
  FROM (SELECT DISTINCT site_id, stage AS split FROM pairs) s JOIN pairs p USING (site_id)
  GROUP BY ALL
), splits AS (
  SELECT l.site_id, l.split, l.a AS low_a, l.b AS low_b, h.a AS high_a, h.b AS high_b,
         CASE WHEN flat THEN 0 ELSE (greatest(l.residual, 0) + greatest(h.residual, 0)) / total END AS share
  FROM fits l JOIN fits h ON l.site_id = h.site_id AND l.split = h.split AND h.high JOIN sites ON sites.site_id = l.site_id
  WHERE NOT l.high AND l.stages >= 2 AND h.stages >= 2
), best AS (
  SELECT * FROM splits
  QUALIFY share <= min(share) OVER (PARTITION BY site_id) + 1e-9
), chosen AS (
  SELECT * FROM best QUALIFY split = min(split) OVER (PARTITION BY site_id)
), at_median AS (
  SELECT site_id, max(stage) AS split FROM pairs JOIN sites USING (site_id) WHERE stage <= middle GROUP BY site_id
)
SELECT s.site_id, c.split AS breakpoint, c.low_a, c.low_b, c.high_a, c.high_b, s.pairs, c.share AS unexplained, m.share AS median_unexplained
FROM sites s LEFT JOIN chosen c USING (site_id) LEFT JOIN at_median USING (site_id)
LEFT JOIN splits m ON m.site_id = s.site_id AND m.split = at_median.split
