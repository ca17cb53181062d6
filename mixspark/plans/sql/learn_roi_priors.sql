-- with: model_base
, used AS (SELECT DISTINCT SERIES_ID AS series_id, channel FROM media WHERE t < n_train AND x > 0),
fitted AS (SELECT DISTINCT d.run_id, d.series_id, r.start_time FROM model_draws d JOIN runs r USING (run_id) JOIN ok ON ok.SERIES_ID = d.series_id WHERE distribution = 'posterior'),
newest AS (SELECT DISTINCT ON (series_id) series_id, run_id FROM fitted ORDER BY series_id, start_time DESC NULLS LAST, run_id),
logs AS (SELECT run_id, name AS channel, ln(value) AS x, count(*) OVER (PARTITION BY run_id, name) AS n
    FROM model_draws d JOIN newest USING (run_id) JOIN used u ON u.series_id = newest.series_id AND u.channel = d.name
    WHERE distribution = 'posterior' AND parameter = 'roi' AND value > 0),
learned AS (SELECT channel, count(DISTINCT run_id) AS series, sum(x / n) / count(DISTINCT run_id) AS mu, sum(x * x / n) / count(DISTINCT run_id) AS square FROM logs GROUP BY channel)
SELECT w.channel, coalesce(series, 0) AS series, CASE WHEN series >= 2 THEN mu ELSE roi_mu END AS roi_mu, CASE WHEN series >= 2 THEN sqrt(greatest(square - mu * mu, 0)) ELSE roi_sigma END AS roi_sigma
FROM weights w CROSS JOIN (SELECT * FROM sampler_settings WHERE config_id = 'default') LEFT JOIN learned USING (channel)
