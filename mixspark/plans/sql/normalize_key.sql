-- Each distinct logged key beside its upper-case column-safe form.
SELECT key AS raw_key, upper(trim(regexp_replace(key, '[^0-9A-Za-z]+', '_', 'g'), '_')) AS normalized_key
FROM (SELECT key FROM run_params UNION SELECT key FROM run_metrics)
