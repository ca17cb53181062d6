SELECT run_id, chain, count(*) FILTER (WHERE phase = 'keep') AS kept,
       avg(CASE WHEN accept_prob IS NULL OR isnan(accept_prob) THEN 0 ELSE accept_prob END) FILTER (WHERE phase = 'keep') AS acceptance_rate,
       arg_max(step_size, iteration) AS final_step_size, count(*) FILTER (WHERE phase = 'keep' AND diverging) AS divergent
FROM (SELECT DISTINCT * FROM sampler_steps)
GROUP BY run_id, chain
