-- Landed rows breaking a validation rule, with the first rule broken.
SELECT site_id, param_code, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       qualifier, loaded_at, reason
FROM (
  SELECT r.*,
    CASE WHEN r.site_id NOT IN (SELECT site_id FROM gauge_sites) THEN 'unknown_site'
         WHEN r.ts < TIMESTAMPTZ '2025-10-01 00:00:00+00' OR r.ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'out_of_span'
         WHEN r.value IS NULL OR isnan(r.value) OR r.value = -999999 THEN 'missing_value'
         WHEN r.param_code = '00065' AND r.value < 0 THEN 'negative_stage'
    END AS reason
  FROM gauge_readings r
) WHERE reason IS NOT NULL
