-- with: model_base
, weeks AS (SELECT DISTINCT SERIES_ID, t, WEEK_START FROM frame)
SELECT s.SERIES_ID AS series_id, w.WEEK_START AS week_start, s.channel, s.x AS exposure, md.med AS median, s.xs AS scaled
FROM scaled s JOIN weeks w USING (SERIES_ID, t) LEFT JOIN medians md USING (SERIES_ID, channel)
