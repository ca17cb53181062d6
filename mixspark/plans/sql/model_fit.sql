-- with: model_base
, frame_weeks AS (SELECT DISTINCT SERIES_ID, t, WEEK_START, ORDERS::DOUBLE AS actual FROM frame)
SELECT e.run_id, f.WEEK_START AS week_start, any_value(f.actual) AS actual, avg(e.expected) AS expected_mean,
       quantile_cont(e.expected, 0.05) AS expected_p05, quantile_cont(e.expected, 0.95) AS expected_p95,
       avg(e.baseline) AS baseline_mean
FROM expected_week e JOIN frame_weeks f ON f.SERIES_ID = e.series_id AND f.t = e.t
WHERE e.t < e.n_train
GROUP BY e.run_id, f.WEEK_START
