-- with: model_base
SELECT run_id, chain, draw, channel, beta FROM with_beta
