WITH modelled AS (SELECT DISTINCT i.series_id, i.source_file FROM run_inputs i JOIN runs USING (run_id) WHERE status = 'FINISHED'),
files AS (SELECT SERIES_ID AS series_id, SOURCE_FILE AS source_file, count(*) AS "rows" FROM model_input GROUP BY ALL),
reasons AS (SELECT *, CASE WHEN source_file IS NULL THEN 'unnamed' WHEN source_file = max(source_file) OVER (PARTITION BY series_id) THEN 'latest'
    WHEN EXISTS (SELECT 1 FROM modelled m WHERE m.series_id = files.series_id AND m.source_file = files.source_file) THEN 'modelled' ELSE 'superseded' END AS reason FROM files)
SELECT *, reason = 'superseded' AS archived FROM reasons
