-- Position of each staged row in (week nulls last, load time, other columns) order and its split.
WITH latest AS (
    SELECT SERIES_ID, max(SOURCE_FILE) AS SOURCE_FILE FROM model_input GROUP BY SERIES_ID
), staged AS (
    SELECT m.* FROM model_input m JOIN latest USING (SERIES_ID, SOURCE_FILE)
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY SERIES_ID
               ORDER BY WEEK_START NULLS LAST, LOAD_DT NULLS LAST, ASA_APP NULLS LAST, BING_DISPLAY NULLS LAST,
                        BING_SEARCH NULLS LAST, DV360_DISPLAY NULLS LAST, DV360_DISPLAY_OR_OLV NULLS LAST,
                        FACEBOOK_SOCIAL NULLS LAST, GOOGLE_DISPLAY NULLS LAST, GOOGLE_DISPLAY_OR_OLV NULLS LAST,
                        GOOGLE_SEARCH NULLS LAST, LINKEDIN_SOCIAL NULLS LAST, META_APP NULLS LAST,
                        REDDIT_SOCIAL NULLS LAST, SNAPCHAT_SOCIAL NULLS LAST, TAPTICA_APP NULLS LAST,
                        TWITTER_SOCIAL NULLS LAST, COMMISSIONS_AFFILIATE NULLS LAST, PLACEMENT_AFFILIATE NULLS LAST,
                        BRAND_SPEND NULLS LAST, REDBOX_APP NULLS LAST, LIFTOFF_APP NULLS LAST, ORDERS NULLS LAST,
                        NEWS_ANOMALY NULLS LAST, HOLIDAY_FLAG NULLS LAST, SALE_FLAG NULLS LAST,
                        EMAILS_TOTAL NULLS LAST, SOURCE_FILE NULLS LAST) AS position,
           count(*) OVER (PARTITION BY SERIES_ID) AS n
    FROM staged
)
SELECT SERIES_ID AS series_id, position, WEEK_START AS week_start, LOAD_DT AS load_dt,
       CASE WHEN position <= floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM ranked
