-- Newest run of each active experiment (greatest start, then smallest run id).
WITH ranked AS (
    SELECT e.experiment_id, e.name AS experiment_name, r.run_id, r.start_time, r.status,
           row_number() OVER (PARTITION BY e.experiment_id ORDER BY r.start_time DESC, r.run_id ASC) AS rn
    FROM experiments e JOIN runs r USING (experiment_id)
    WHERE e.lifecycle_stage = 'active'
)
SELECT experiment_id, experiment_name, run_id, start_time, status FROM ranked WHERE rn = 1
