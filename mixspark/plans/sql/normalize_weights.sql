-- Weights divided by the number of weights of their config.
SELECT config_id, channel, weight::DOUBLE AS weight, weight / count(*) OVER (PARTITION BY config_id) AS normalized_weight
FROM channel_weights
