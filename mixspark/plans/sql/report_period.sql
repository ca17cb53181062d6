-- First and last training week of each series (training = earliest 80% of staged rows).
WITH latest AS (
    SELECT SERIES_ID, max(SOURCE_FILE) AS SOURCE_FILE FROM model_input GROUP BY SERIES_ID
), staged AS (
    SELECT m.* FROM model_input m JOIN latest USING (SERIES_ID, SOURCE_FILE)
), ranked AS (
    SELECT SERIES_ID, WEEK_START,
           row_number() OVER (PARTITION BY SERIES_ID ORDER BY WEEK_START NULLS LAST, LOAD_DT) AS position,
           count(*) OVER (PARTITION BY SERIES_ID) AS n
    FROM staged
)
SELECT SERIES_ID AS series_id, min(WEEK_START) AS start_week, max(WEEK_START) AS end_week, count(*) AS train_rows
FROM ranked WHERE position <= floor(n * 0.8::DOUBLE)
GROUP BY SERIES_ID
