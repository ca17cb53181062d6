-- Each series' latest file (greatest non-null name), version and row counts.
WITH per_file AS (
    SELECT SERIES_ID, SOURCE_FILE, count(*) AS n, max(LOAD_DT) AS max_load
    FROM model_input GROUP BY SERIES_ID, SOURCE_FILE
), latest AS (
    SELECT SERIES_ID, max(SOURCE_FILE) AS f FROM model_input GROUP BY SERIES_ID
)
SELECT l.SERIES_ID AS series_id, l.f AS latest_source_file,
       (SELECT count(*) FROM per_file p WHERE p.SERIES_ID = l.SERIES_ID AND p.SOURCE_FILE IS NOT NULL) AS versions,
       coalesce((SELECT p.n FROM per_file p WHERE p.SERIES_ID = l.SERIES_ID AND p.SOURCE_FILE = l.f), 0) AS latest_rows,
       coalesce((SELECT p.n FROM per_file p WHERE p.SERIES_ID = l.SERIES_ID AND p.SOURCE_FILE IS NULL), 0) AS null_version_rows,
       (SELECT p.max_load FROM per_file p WHERE p.SERIES_ID = l.SERIES_ID AND p.SOURCE_FILE = l.f) AS latest_load
FROM latest l
