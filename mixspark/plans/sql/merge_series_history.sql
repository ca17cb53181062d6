WITH dated AS (
SELECT SERIES_ID, date_trunc('week', WEEK_START + CASE WHEN dayofweek(WEEK_START) = 0 THEN 1 ELSE 0 END)::date AS monday, SOURCE_FILE, LOAD_DT,
       ASA_APP::decimal(38,2) AS ASA_APP, BING_DISPLAY::decimal(38,2) AS BING_DISPLAY, BING_SEARCH::decimal(38,2) AS BING_SEARCH, DV360_DISPLAY::decimal(38,2) AS DV360_DISPLAY,
       DV360_DISPLAY_OR_OLV::decimal(38,2) AS DV360_DISPLAY_OR_OLV, FACEBOOK_SOCIAL::decimal(38,2) AS FACEBOOK_SOCIAL, GOOGLE_DISPLAY::decimal(38,2) AS GOOGLE_DISPLAY, GOOGLE_DISPLAY_OR_OLV::decimal(38,2) AS GOOGLE_DISPLAY_OR_OLV,
       GOOGLE_SEARCH::decimal(38,2) AS GOOGLE_SEARCH, LINKEDIN_SOCIAL::decimal(38,2) AS LINKEDIN_SOCIAL, META_APP::decimal(38,2) AS META_APP, REDDIT_SOCIAL::decimal(38,2) AS REDDIT_SOCIAL,
       SNAPCHAT_SOCIAL::decimal(38,2) AS SNAPCHAT_SOCIAL, TAPTICA_APP::decimal(38,2) AS TAPTICA_APP, TWITTER_SOCIAL::decimal(38,2) AS TWITTER_SOCIAL, COMMISSIONS_AFFILIATE::decimal(38,2) AS COMMISSIONS_AFFILIATE,
       PLACEMENT_AFFILIATE::decimal(38,2) AS PLACEMENT_AFFILIATE, BRAND_SPEND::decimal(38,2) AS BRAND_SPEND, REDBOX_APP::decimal(38,2) AS REDBOX_APP, LIFTOFF_APP::decimal(38,2) AS LIFTOFF_APP,
       ORDERS::decimal(38,2) AS ORDERS, NEWS_ANOMALY::decimal(38,2) AS NEWS_ANOMALY, HOLIDAY_FLAG::decimal(38,2) AS HOLIDAY_FLAG, SALE_FLAG::decimal(38,2) AS SALE_FLAG,
       EMAILS_TOTAL::decimal(38,2) AS EMAILS_TOTAL
FROM model_input),
weeks AS (SELECT SERIES_ID, monday, max(SOURCE_FILE) AS newest FROM dated GROUP BY ALL),
ranked AS (
SELECT *, row_number() OVER (PARTITION BY SERIES_ID, monday, name ORDER BY SOURCE_FILE DESC NULLS LAST, LOAD_DT DESC, value DESC) AS place
FROM (UNPIVOT dated ON ASA_APP, BING_DISPLAY, BING_SEARCH, DV360_DISPLAY, DV360_DISPLAY_OR_OLV, FACEBOOK_SOCIAL, GOOGLE_DISPLAY, GOOGLE_DISPLAY_OR_OLV,
       GOOGLE_SEARCH, LINKEDIN_SOCIAL, META_APP, REDDIT_SOCIAL, SNAPCHAT_SOCIAL, TAPTICA_APP, TWITTER_SOCIAL, COMMISSIONS_AFFILIATE,
       PLACEMENT_AFFILIATE, BRAND_SPEND, REDBOX_APP, LIFTOFF_APP, ORDERS, NEWS_ANOMALY, HOLIDAY_FLAG, SALE_FLAG,
       EMAILS_TOTAL INTO NAME name VALUE value) WHERE value >= 0),
best AS (PIVOT (SELECT SERIES_ID, monday, name, value FROM ranked WHERE place = 1) ON name IN ('ASA_APP', 'BING_DISPLAY', 'BING_SEARCH', 'DV360_DISPLAY', 'DV360_DISPLAY_OR_OLV', 'FACEBOOK_SOCIAL', 'GOOGLE_DISPLAY', 'GOOGLE_DISPLAY_OR_OLV',
       'GOOGLE_SEARCH', 'LINKEDIN_SOCIAL', 'META_APP', 'REDDIT_SOCIAL', 'SNAPCHAT_SOCIAL', 'TAPTICA_APP', 'TWITTER_SOCIAL', 'COMMISSIONS_AFFILIATE',
       'PLACEMENT_AFFILIATE', 'BRAND_SPEND', 'REDBOX_APP', 'LIFTOFF_APP', 'ORDERS', 'NEWS_ANOMALY', 'HOLIDAY_FLAG', 'SALE_FLAG',
       'EMAILS_TOTAL') USING max(value) GROUP BY SERIES_ID, monday),
patched AS (
SELECT SERIES_ID, monday, count(*) FILTER (WHERE SOURCE_FILE IS DISTINCT FROM newest) AS n
FROM ranked JOIN weeks USING (SERIES_ID, monday) WHERE place = 1 GROUP BY ALL)
SELECT SERIES_ID, monday AS WEEK_START,
       ASA_APP, BING_DISPLAY, BING_SEARCH, DV360_DISPLAY, DV360_DISPLAY_OR_OLV, FACEBOOK_SOCIAL, GOOGLE_DISPLAY, GOOGLE_DISPLAY_OR_OLV,
       GOOGLE_SEARCH, LINKEDIN_SOCIAL, META_APP, REDDIT_SOCIAL, SNAPCHAT_SOCIAL, TAPTICA_APP, TWITTER_SOCIAL, COMMISSIONS_AFFILIATE,
       PLACEMENT_AFFILIATE, BRAND_SPEND, REDBOX_APP, LIFTOFF_APP, ORDERS, NEWS_ANOMALY, HOLIDAY_FLAG, SALE_FLAG,
       EMAILS_TOTAL,
       newest AS SOURCE_FILE, coalesce(n, 0) AS PATCHED
FROM weeks LEFT JOIN best USING (SERIES_ID, monday) LEFT JOIN patched USING (SERIES_ID, monday)
