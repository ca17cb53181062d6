-- Whether each series' latest file (exact repeats once) is one clean row per consecutive Monday.
WITH latest AS (
    SELECT SERIES_ID, max(SOURCE_FILE) AS SOURCE_FILE FROM model_input GROUP BY SERIES_ID
), frame_rows AS (
    SELECT DISTINCT m.* FROM model_input m JOIN latest USING (SERIES_ID, SOURCE_FILE)
), checks AS (
    SELECT SERIES_ID, any_value(SOURCE_FILE) AS source_file, count(*) AS n_rows,
           count(DISTINCT WEEK_START) AS weeks, min(WEEK_START) AS first_week, max(WEEK_START) AS last_week,
           bool_or(isodow(WEEK_START) <> 1) AS non_monday,
           bool_or(ASA_APP IS NULL OR BING_DISPLAY IS NULL OR BING_SEARCH IS NULL OR DV360_DISPLAY IS NULL
                   OR DV360_DISPLAY_OR_OLV IS NULL OR FACEBOOK_SOCIAL IS NULL OR GOOGLE_DISPLAY IS NULL
                   OR GOOGLE_DISPLAY_OR_OLV IS NULL OR GOOGLE_SEARCH IS NULL OR LINKEDIN_SOCIAL IS NULL
                   OR META_APP IS NULL OR REDDIT_SOCIAL IS NULL OR SNAPCHAT_SOCIAL IS NULL OR TAPTICA_APP IS NULL
                   OR TWITTER_SOCIAL IS NULL OR COMMISSIONS_AFFILIATE IS NULL OR PLACEMENT_AFFILIATE IS NULL
                   OR BRAND_SPEND IS NULL OR REDBOX_APP IS NULL OR LIFTOFF_APP IS NULL OR ORDERS IS NULL
                   OR NEWS_ANOMALY IS NULL OR HOLIDAY_FLAG IS NULL OR SALE_FLAG IS NULL OR EMAILS_TOTAL IS NULL) AS has_null,
           bool_or(ASA_APP < 0 OR BING_DISPLAY < 0 OR BING_SEARCH < 0 OR DV360_DISPLAY < 0
                   OR DV360_DISPLAY_OR_OLV < 0 OR FACEBOOK_SOCIAL < 0 OR GOOGLE_DISPLAY < 0
                   OR GOOGLE_DISPLAY_OR_OLV < 0 OR GOOGLE_SEARCH < 0 OR LINKEDIN_SOCIAL < 0
                   OR META_APP < 0 OR REDDIT_SOCIAL < 0 OR SNAPCHAT_SOCIAL < 0 OR TAPTICA_APP < 0
                   OR TWITTER_SOCIAL < 0 OR COMMISSIONS_AFFILIATE < 0 OR PLACEMENT_AFFILIATE < 0
                   OR BRAND_SPEND < 0 OR REDBOX_APP < 0 OR LIFTOFF_APP < 0 OR ORDERS < 0
                   OR NEWS_ANOMALY < 0 OR HOLIDAY_FLAG < 0 OR SALE_FLAG < 0 OR EMAILS_TOTAL < 0) AS has_negative
    FROM frame_rows GROUP BY SERIES_ID
), series AS (SELECT DISTINCT SERIES_ID FROM model_input)
SELECT s.SERIES_ID AS series_id, c.source_file, coalesce(c.weeks, 0) AS weeks, c.first_week, c.last_week,
       CASE WHEN c.SERIES_ID IS NULL THEN 'no_file'
            WHEN c.n_rows > c.weeks THEN 'repeated_week'
            WHEN c.non_monday THEN 'not_monday'
            WHEN c.weeks < date_diff('day', c.first_week, c.last_week) // 7 + 1 THEN 'missing_week'
            WHEN coalesce(c.has_null, false) THEN 'null_value'
            WHEN coalesce(c.has_negative, false) THEN 'negative_value'
            ELSE 'ok' END AS status
FROM series s LEFT JOIN checks c USING (SERIES_ID)
