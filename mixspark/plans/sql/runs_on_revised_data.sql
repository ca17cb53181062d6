WITH latest AS (SELECT SERIES_ID, max(SOURCE_FILE) AS latest_file FROM model_input WHERE SOURCE_FILE IS NOT NULL GROUP BY SERIES_ID),
vals AS (SELECT SERIES_ID, SOURCE_FILE, WEEK_START,
    list_sort(list(DISTINCT row(*COLUMNS(* EXCLUDE (SERIES_ID, SOURCE_FILE, WEEK_START, LOAD_DT)))::VARCHAR)) AS vs
    FROM model_input WHERE WEEK_START IS NOT NULL GROUP BY ALL),
orders AS (SELECT DISTINCT ON (SERIES_ID, SOURCE_FILE, WEEK_START) SERIES_ID, SOURCE_FILE, WEEK_START, ORDERS AS o FROM model_input WHERE ORDERS IS NOT NULL
    ORDER BY SERIES_ID, SOURCE_FILE, WEEK_START, LOAD_DT DESC NULLS LAST, ORDERS DESC),
spend AS (SELECT DISTINCT ON (SERIES_ID, SOURCE_FILE, WEEK_START) SERIES_ID, SOURCE_FILE, WEEK_START, BRAND_SPEND AS s FROM model_input WHERE BRAND_SPEND IS NOT NULL
    ORDER BY SERIES_ID, SOURCE_FILE, WEEK_START, LOAD_DT DESC NULLS LAST, BRAND_SPEND DESC),
weeks AS (SELECT *, row_number() OVER (PARTITION BY SERIES_ID, SOURCE_FILE ORDER BY WEEK_START) AS place, count(*) OVER (PARTITION BY SERIES_ID, SOURCE_FILE) AS n
    FROM vals LEFT JOIN orders USING (SERIES_ID, SOURCE_FILE, WEEK_START) LEFT JOIN spend USING (SERIES_ID, SOURCE_FILE, WEEK_START)),
compared AS (SELECT a.SERIES_ID AS series_id, a.SOURCE_FILE AS source_file, count(*) AS train_weeks, count(*) FILTER (WHERE a.vs IS DISTINCT FROM b.vs) AS revised_weeks,
    sum(a.o) FILTER (WHERE b.vs IS NOT NULL) AS o1, sum(b.o) AS o2, sum(a.s) FILTER (WHERE b.vs IS NOT NULL) AS s1, sum(b.s) AS s2
    FROM weeks a JOIN latest l USING (SERIES_ID) LEFT JOIN weeks b ON b.SERIES_ID = a.SERIES_ID AND b.SOURCE_FILE = l.latest_file AND b.WEEK_START = a.WEEK_START
    WHERE a.place <= a.n * 8 // 10 GROUP BY ALL)
SELECT run_id, r.series_id, r.source_file, latest_file, coalesce(train_weeks, 0) AS train_weeks, coalesce(revised_weeks, 0) AS revised_weeks,
    coalesce(o1, 0) AS orders_then, coalesce(o2, 0) AS orders_now, coalesce(s1, 0) AS spend_then, coalesce(s2, 0) AS spend_now
FROM run_inputs r LEFT JOIN compared c ON c.series_id = r.series_id AND c.source_file = r.source_file LEFT JOIN latest l ON l.SERIES_ID = r.series_id
