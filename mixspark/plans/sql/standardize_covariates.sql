-- with: model_base
, weeks AS (SELECT DISTINCT SERIES_ID, t, WEEK_START, ORDERS::DOUBLE AS y FROM frame)
, kpi AS (
    SELECT w.SERIES_ID, w.WEEK_START, 'orders' AS name, w.y AS value, s.mean_y AS center, s.sd_y AS scale
    FROM weeks w JOIN series_stats s USING (SERIES_ID)
), covs AS (
    SELECT c.SERIES_ID, w.WEEK_START, c.name, c.v AS value, c.center, c.scale
    FROM cov c JOIN weeks w USING (SERIES_ID, t)
), rows_ AS (SELECT * FROM kpi UNION ALL SELECT * FROM covs)
SELECT r.SERIES_ID AS series_id, r.WEEK_START AS week_start, r.name, r.value, r.center, r.scale,
       CASE WHEN r.scale = 0 THEN 0 ELSE (r.value - r.center) / r.scale END AS standardized
FROM rows_ r JOIN series_stats s USING (SERIES_ID) WHERE s.sd_y <> 0
