-- Final MAPE, wMAPE, R-squared and training time per run; the greatest raw key wins a clash.
WITH d AS (SELECT DISTINCT run_id, key, value, step, logged_at FROM run_metrics),
latest AS (
    SELECT *, upper(trim(regexp_replace(key, '[^0-9A-Za-z]+', '_', 'g'), '_')) AS k
    FROM d QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, value DESC) = 1
), pick AS (
    SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY run_id, k ORDER BY key DESC) = 1
)
SELECT run_id,
       max(value) FILTER (WHERE k = 'MAPE') AS mape,
       max(value) FILTER (WHERE k = 'WMAPE') AS wmape,
       max(value) FILTER (WHERE k = 'R_SQUARED') AS r_squared,
       max(value) FILTER (WHERE k = 'TRAIN_TIME') AS train_time
FROM pick GROUP BY run_id
