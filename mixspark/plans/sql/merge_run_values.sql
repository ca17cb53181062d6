-- Parameters and final metrics per run under normalised keys; metric > parameter > field,
-- then the greatest raw key.
WITH d AS (SELECT DISTINCT run_id, key, value, step, logged_at FROM run_metrics),
latest AS (
    SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, value DESC) = 1
), ids AS (
    SELECT run_id FROM run_params UNION SELECT run_id FROM run_metrics
), cands AS (
    SELECT run_id, upper(trim(regexp_replace(key, '[^0-9A-Za-z]+', '_', 'g'), '_')) AS k, 1 AS pr, 'param' AS kind,
           key AS raw_key, value AS value_text, NULL::DOUBLE AS value_double FROM run_params
    UNION ALL
    SELECT run_id, upper(trim(regexp_replace(key, '[^0-9A-Za-z]+', '_', 'g'), '_')), 2, 'metric', key, NULL, value FROM latest
    UNION ALL SELECT run_id, 'RUN_ID', 0, 'field', 'RUN_ID', run_id, NULL FROM ids
    UNION ALL SELECT run_id, 'LOAD_TIMESTAMP', 0, 'field', 'LOAD_TIMESTAMP', NULL, NULL FROM ids
)
SELECT run_id, k AS key, kind, raw_key, value_text, value_double, count(*) OVER (PARTITION BY run_id, k) AS candidates
FROM cands
QUALIFY row_number() OVER (PARTITION BY run_id, k ORDER BY pr DESC, raw_key DESC) = 1
