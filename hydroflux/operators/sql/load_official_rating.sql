-- Published rating rows as stage and flow, with the row count of each site.
SELECT site_id, indep AS stage, dep AS flow, count(*) OVER (PARTITION BY site_id) AS points
FROM official_ratings
