-- Runs per experiment by status, with the newest start.
SELECT e.experiment_id, e.name, e.lifecycle_stage,
       count(r.run_id) AS runs,
       count(r.run_id) FILTER (WHERE r.status = 'FINISHED') AS finished,
       count(r.run_id) FILTER (WHERE r.status = 'FAILED') AS failed,
       count(r.run_id) FILTER (WHERE r.status = 'RUNNING') AS running,
       count(r.run_id) FILTER (WHERE r.status = 'KILLED') AS killed,
       max(r.start_time) AS latest_start
FROM experiments e LEFT JOIN runs r USING (experiment_id)
GROUP BY e.experiment_id, e.name, e.lifecycle_stage
