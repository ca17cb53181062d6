-- Profile of every (series, file) pair of the input, a null file forming its own group.
WITH base AS (
    SELECT *, (ASA_APP IS NULL OR BING_DISPLAY IS NULL OR BING_SEARCH IS NULL OR DV360_DISPLAY IS NULL
               OR DV360_DISPLAY_OR_OLV IS NULL OR FACEBOOK_SOCIAL IS NULL OR GOOGLE_DISPLAY IS NULL
               OR GOOGLE_DISPLAY_OR_OLV IS NULL OR GOOGLE_SEARCH IS NULL OR LINKEDIN_SOCIAL IS NULL
               OR META_APP IS NULL OR REDDIT_SOCIAL IS NULL OR SNAPCHAT_SOCIAL IS NULL OR TAPTICA_APP IS NULL
               OR TWITTER_SOCIAL IS NULL OR COMMISSIONS_AFFILIATE IS NULL OR PLACEMENT_AFFILIATE IS NULL
               OR BRAND_SPEND IS NULL OR REDBOX_APP IS NULL OR LIFTOFF_APP IS NULL OR ORDERS IS NULL
               OR NEWS_ANOMALY IS NULL OR HOLIDAY_FLAG IS NULL OR SALE_FLAG IS NULL OR EMAILS_TOTAL IS NULL) AS has_null,
           coalesce(ASA_APP < 0 OR BING_DISPLAY < 0 OR BING_SEARCH < 0 OR DV360_DISPLAY < 0
               OR DV360_DISPLAY_OR_OLV < 0 OR FACEBOOK_SOCIAL < 0 OR GOOGLE_DISPLAY < 0
               OR GOOGLE_DISPLAY_OR_OLV < 0 OR GOOGLE_SEARCH < 0 OR LINKEDIN_SOCIAL < 0
               OR META_APP < 0 OR REDDIT_SOCIAL < 0 OR SNAPCHAT_SOCIAL < 0 OR TAPTICA_APP < 0
               OR TWITTER_SOCIAL < 0 OR COMMISSIONS_AFFILIATE < 0 OR PLACEMENT_AFFILIATE < 0
               OR BRAND_SPEND < 0 OR REDBOX_APP < 0 OR LIFTOFF_APP < 0, false) AS has_negative
    FROM model_input
), distinct_rows AS (
    SELECT DISTINCT SERIES_ID, SOURCE_FILE, WEEK_START, ASA_APP, BING_DISPLAY, BING_SEARCH, DV360_DISPLAY,
           DV360_DISPLAY_OR_OLV, FACEBOOK_SOCIAL, GOOGLE_DISPLAY, GOOGLE_DISPLAY_OR_OLV, GOOGLE_SEARCH,
           LINKEDIN_SOCIAL, META_APP, REDDIT_SOCIAL, SNAPCHAT_SOCIAL, TAPTICA_APP, TWITTER_SOCIAL,
           COMMISSIONS_AFFILIATE, PLACEMENT_AFFILIATE, BRAND_SPEND, REDBOX_APP, LIFTOFF_APP, ORDERS,
           NEWS_ANOMALY, HOLIDAY_FLAG, SALE_FLAG, EMAILS_TOTAL, LOAD_DT
    FROM model_input
), per_week_distinct AS (
    SELECT SERIES_ID, SOURCE_FILE, WEEK_START, count(*) AS d FROM distinct_rows GROUP BY ALL
), mondays AS (
    SELECT SERIES_ID, SOURCE_FILE, min(WEEK_START) AS first_monday, max(WEEK_START) AS last_monday,
           count(DISTINCT WEEK_START) AS n_mondays
    FROM model_input WHERE isodow(WEEK_START) = 1 GROUP BY ALL
), agg AS (
    SELECT SERIES_ID, SOURCE_FILE, count(*) AS rows, count(DISTINCT WEEK_START) AS weeks,
           count(*) FILTER (WHERE isodow(WEEK_START) <> 1) AS non_monday_rows,
           count(*) FILTER (WHERE has_null) AS null_rows, count(*) FILTER (WHERE has_negative) AS negative_rows,
           min(WEEK_START) AS first_week, max(WEEK_START) AS last_week, max(LOAD_DT) AS last_load
    FROM base GROUP BY ALL
)
SELECT a.SERIES_ID AS series_id, a.SOURCE_FILE AS source_file, a.rows,
       (SELECT sum(d) FROM per_week_distinct p WHERE p.SERIES_ID = a.SERIES_ID AND p.SOURCE_FILE IS NOT DISTINCT FROM a.SOURCE_FILE) AS distinct_rows,
       a.weeks,
       (SELECT count(*) FROM per_week_distinct p WHERE p.SERIES_ID = a.SERIES_ID AND p.SOURCE_FILE IS NOT DISTINCT FROM a.SOURCE_FILE AND p.d > 1) AS repeated_weeks,
       a.non_monday_rows,
       coalesce((SELECT date_diff('day', m.first_monday, m.last_monday) // 7 + 1 - m.n_mondays FROM mondays m
                 WHERE m.SERIES_ID = a.SERIES_ID AND m.SOURCE_FILE IS NOT DISTINCT FROM a.SOURCE_FILE), 0) AS missing_weeks,
       a.null_rows, a.negative_rows, a.first_week, a.last_week, a.last_load,
       NOT EXISTS (SELECT 1 FROM per_week_distinct p WHERE p.SERIES_ID = a.SERIES_ID AND p.SOURCE_FILE IS NOT DISTINCT FROM a.SOURCE_FILE AND p.d > 1)
         AND a.non_monday_rows = 0 AND a.null_rows = 0 AND a.negative_rows = 0
         AND coalesce((SELECT date_diff('day', m.first_monday, m.last_monday) // 7 + 1 - m.n_mondays FROM mondays m
                 WHERE m.SERIES_ID = a.SERIES_ID AND m.SOURCE_FILE IS NOT DISTINCT FROM a.SOURCE_FILE), 0) = 0 AS ok
FROM agg a
