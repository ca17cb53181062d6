WITH expected AS (
SELECT unnest(['asa_app', 'bing_display', 'bing_search', 'dv360_display', 'dv360_display_or_olv', 'facebook_social', 'google_display', 'google_display_or_olv',
       'google_search', 'linkedin_social', 'meta_app', 'reddit_social', 'snapchat_social', 'taptica_app', 'twitter_social', 'commissions_affiliate',
       'placement_affiliate', 'brand_spend', 'redbox_app', 'liftoff_app']) AS key, 'weight' AS kind
UNION ALL SELECT unnest(['roi_mu', 'roi_sigma', 'sample_prior', 'n_chains', 'n_adapt', 'n_burnin', 'n_keep', 'seed']), 'setting'
UNION ALL SELECT unnest(['train_time', 'MAPE', 'wMAPE', 'R_Squared']), 'metric'),
final AS (SELECT run_id, key, arg_max(value, (step, logged_at, value)) AS value FROM run_metrics GROUP BY ALL),
logged AS (
SELECT DISTINCT run_id, key, true AS found FROM run_params JOIN expected USING (key) WHERE kind <> 'metric' AND regexp_matches(value, '\S')
UNION ALL SELECT run_id, key, true FROM final JOIN expected USING (key) WHERE kind = 'metric' AND NOT isnan(value)),
listed AS (
SELECT run_id, count(found) FILTER (WHERE kind = 'weight') AS weights, count(found) FILTER (WHERE kind = 'setting') AS settings, count(found) FILTER (WHERE kind = 'metric') AS metrics,
       coalesce(list(key ORDER BY key) FILTER (WHERE found IS NULL), []) AS missing
FROM runs CROSS JOIN expected LEFT JOIN logged USING (run_id, key) GROUP BY run_id)
SELECT run_id, status, weights, settings, metrics, missing, status = 'FINISHED' AND len(missing) = 0 AS complete
FROM runs JOIN listed USING (run_id)
