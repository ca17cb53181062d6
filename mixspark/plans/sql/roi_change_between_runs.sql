WITH roi AS (SELECT run_id, name AS channel, value FROM model_draws WHERE distribution = 'posterior' AND parameter = 'roi'),
fitted AS (SELECT DISTINCT run_id, d.series_id, start_time FROM model_draws d JOIN runs USING (run_id) WHERE distribution = 'posterior'),
steps AS (SELECT run_id, lag(run_id) OVER (PARTITION BY series_id ORDER BY start_time, run_id) AS previous_run_id FROM fitted)
SELECT s.run_id, previous_run_id, a.channel, avg(a.value) AS roi_mean, avg(b.value) AS previous_roi_mean, avg(a.value) - avg(b.value) AS change,
       avg(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0 END) AS prob_higher
FROM steps s JOIN roi a ON a.run_id = s.run_id JOIN roi b ON b.run_id = s.previous_run_id AND a.channel = b.channel
GROUP BY ALL
