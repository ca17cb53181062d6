WITH delivered AS (
SELECT DISTINCT SERIES_ID AS series_id, SOURCE_FILE AS source_file, WEEK_START AS week_start, LOAD_DT, NEWS_ANOMALY, HOLIDAY_FLAG, SALE_FLAG,
       ASA_APP::decimal(38,2) AS asa_app, BING_DISPLAY::decimal(38,2) AS bing_display, BING_SEARCH::decimal(38,2) AS bing_search, DV360_DISPLAY::decimal(38,2) AS dv360_display,
       DV360_DISPLAY_OR_OLV::decimal(38,2) AS dv360_display_or_olv, FACEBOOK_SOCIAL::decimal(38,2) AS facebook_social, GOOGLE_DISPLAY::decimal(38,2) AS google_display, GOOGLE_DISPLAY_OR_OLV::decimal(38,2) AS google_display_or_olv,
       GOOGLE_SEARCH::decimal(38,2) AS google_search, LINKEDIN_SOCIAL::decimal(38,2) AS linkedin_social, META_APP::decimal(38,2) AS meta_app, REDDIT_SOCIAL::decimal(38,2) AS reddit_social,
       SNAPCHAT_SOCIAL::decimal(38,2) AS snapchat_social, TAPTICA_APP::decimal(38,2) AS taptica_app, TWITTER_SOCIAL::decimal(38,2) AS twitter_social, COMMISSIONS_AFFILIATE::decimal(38,2) AS commissions_affiliate,
       PLACEMENT_AFFILIATE::decimal(38,2) AS placement_affiliate, BRAND_SPEND::decimal(38,2) AS brand_spend, REDBOX_APP::decimal(38,2) AS redbox_app, LIFTOFF_APP::decimal(38,2) AS liftoff_app,
       ORDERS::decimal(38,2) AS orders, EMAILS_TOTAL::decimal(38,2) AS emails_total
FROM model_input),
positive AS (SELECT * FROM (UNPIVOT delivered ON asa_app, bing_display, bing_search, dv360_display, dv360_display_or_olv, facebook_social, google_display, google_display_or_olv,
       google_search, linkedin_social, meta_app, reddit_social, snapchat_social, taptica_app, twitter_social, commissions_affiliate,
       placement_affiliate, brand_spend, redbox_app, liftoff_app, orders, emails_total INTO NAME column_name VALUE value) WHERE value > 0),
usual AS (SELECT series_id, column_name, median(value::double) AS typical FROM positive GROUP BY ALL),
latest AS (SELECT SERIES_ID AS series_id, max(SOURCE_FILE) AS latest_file FROM model_input GROUP BY ALL)
SELECT DISTINCT series_id, source_file, week_start, column_name, value, typical, value::double / typical AS ratio, coalesce(source_file = latest_file, false) AS in_latest
FROM positive JOIN usual USING (series_id, column_name) JOIN latest USING (series_id)
WHERE value::double > 30 * typical OR value::double * 30 < typical
