-- Final value of each run metric: greatest step, then latest time, then greatest value (NaN highest).
WITH d AS (SELECT DISTINCT run_id, key, value, step, logged_at FROM run_metrics),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, value DESC) AS rn,
           count(*) OVER (PARTITION BY run_id, key) AS versions
    FROM d
)
SELECT run_id, key, value, step, logged_at, versions FROM ranked WHERE rn = 1
