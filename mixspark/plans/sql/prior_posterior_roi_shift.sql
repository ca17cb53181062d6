-- ROI prior and posterior per run and channel: mean, 90% interval, shift and interval narrowing.
WITH s AS (
    SELECT run_id, series_id, name AS channel,
           avg(value) FILTER (WHERE distribution = 'prior') AS prior_mean,
           quantile_cont(value, 0.05) FILTER (WHERE distribution = 'prior') AS prior_p05,
           quantile_cont(value, 0.95) FILTER (WHERE distribution = 'prior') AS prior_p95,
           avg(value) FILTER (WHERE distribution = 'posterior') AS posterior_mean,
           quantile_cont(value, 0.05) FILTER (WHERE distribution = 'posterior') AS posterior_p05,
           quantile_cont(value, 0.95) FILTER (WHERE distribution = 'posterior') AS posterior_p95
    FROM model_draws WHERE parameter = 'roi'
    GROUP BY run_id, series_id, name
)
SELECT run_id, series_id, channel, prior_mean, prior_p05, prior_p95,
       posterior_mean, posterior_p05, posterior_p95,
       posterior_mean - prior_mean AS mean_shift,
       CASE WHEN prior_p95 - prior_p05 <> 0
            THEN (posterior_p95 - posterior_p05) / (prior_p95 - prior_p05) END AS width_ratio
FROM s
