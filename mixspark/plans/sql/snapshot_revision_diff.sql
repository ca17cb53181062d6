-- Cell-by-cell revisions of each file against the previous file (by name) of its series.
WITH d AS (SELECT DISTINCT * FROM model_input WHERE SOURCE_FILE IS NOT NULL),
single AS (
    SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY SERIES_ID, SOURCE_FILE, WEEK_START) = 1
), files AS (
    SELECT SERIES_ID, SOURCE_FILE, lag(SOURCE_FILE) OVER (PARTITION BY SERIES_ID ORDER BY SOURCE_FILE) AS prev
    FROM (SELECT DISTINCT SERIES_ID, SOURCE_FILE FROM d)
), typed AS (
    SELECT SERIES_ID, SOURCE_FILE, WEEK_START,
           ASA_APP::DECIMAL(38,2) AS ASA_APP,
           BING_DISPLAY::DECIMAL(38,2) AS BING_DISPLAY,
           BING_SEARCH::DECIMAL(38,2) AS BING_SEARCH,
           DV360_DISPLAY::DECIMAL(38,2) AS DV360_DISPLAY,
           DV360_DISPLAY_OR_OLV::DECIMAL(38,2) AS DV360_DISPLAY_OR_OLV,
           FACEBOOK_SOCIAL::DECIMAL(38,2) AS FACEBOOK_SOCIAL,
           GOOGLE_DISPLAY::DECIMAL(38,2) AS GOOGLE_DISPLAY,
           GOOGLE_DISPLAY_OR_OLV::DECIMAL(38,2) AS GOOGLE_DISPLAY_OR_OLV,
           GOOGLE_SEARCH::DECIMAL(38,2) AS GOOGLE_SEARCH,
           LINKEDIN_SOCIAL::DECIMAL(38,2) AS LINKEDIN_SOCIAL,
           META_APP::DECIMAL(38,2) AS META_APP,
           REDDIT_SOCIAL::DECIMAL(38,2) AS REDDIT_SOCIAL,
           SNAPCHAT_SOCIAL::DECIMAL(38,2) AS SNAPCHAT_SOCIAL,
           TAPTICA_APP::DECIMAL(38,2) AS TAPTICA_APP,
           TWITTER_SOCIAL::DECIMAL(38,2) AS TWITTER_SOCIAL,
           COMMISSIONS_AFFILIATE::DECIMAL(38,2) AS COMMISSIONS_AFFILIATE,
           PLACEMENT_AFFILIATE::DECIMAL(38,2) AS PLACEMENT_AFFILIATE,
           BRAND_SPEND::DECIMAL(38,2) AS BRAND_SPEND,
           REDBOX_APP::DECIMAL(38,2) AS REDBOX_APP,
           LIFTOFF_APP::DECIMAL(38,2) AS LIFTOFF_APP,
           ORDERS::DECIMAL(38,2) AS ORDERS,
           NEWS_ANOMALY::DECIMAL(38,2) AS NEWS_ANOMALY,
           HOLIDAY_FLAG::DECIMAL(38,2) AS HOLIDAY_FLAG,
           SALE_FLAG::DECIMAL(38,2) AS SALE_FLAG,
           EMAILS_TOTAL::DECIMAL(38,2) AS EMAILS_TOTAL
    FROM single
), cells AS (
    SELECT SERIES_ID, SOURCE_FILE, WEEK_START, lower(col) AS col, v
    FROM typed UNPIVOT INCLUDE NULLS (v FOR col IN (ASA_APP, BING_DISPLAY, BING_SEARCH, DV360_DISPLAY, DV360_DISPLAY_OR_OLV, FACEBOOK_SOCIAL, GOOGLE_DISPLAY, GOOGLE_DISPLAY_OR_OLV, GOOGLE_SEARCH, LINKEDIN_SOCIAL, META_APP, REDDIT_SOCIAL, SNAPCHAT_SOCIAL, TAPTICA_APP, TWITTER_SOCIAL, COMMISSIONS_AFFILIATE, PLACEMENT_AFFILIATE, BRAND_SPEND, REDBOX_APP, LIFTOFF_APP, ORDERS, NEWS_ANOMALY, HOLIDAY_FLAG, SALE_FLAG, EMAILS_TOTAL))
)
SELECT n.SERIES_ID AS series_id, n.SOURCE_FILE AS source_file, f.prev AS prev_source_file, n.WEEK_START AS week_start,
       n.col AS column_name, o.v AS old_value, n.v AS new_value, (n.v - o.v)::DECIMAL(38,2) AS delta
FROM cells n JOIN files f ON f.SERIES_ID = n.SERIES_ID AND f.SOURCE_FILE = n.SOURCE_FILE
JOIN cells o ON o.SERIES_ID = n.SERIES_ID AND o.SOURCE_FILE = f.prev AND o.WEEK_START = n.WEEK_START AND o.col = n.col
WHERE n.v IS DISTINCT FROM o.v
