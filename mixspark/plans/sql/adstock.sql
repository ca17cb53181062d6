-- with: model_base
, weeks AS (SELECT DISTINCT SERIES_ID, t, WEEK_START FROM frame)
, lagged AS (
    SELECT cur.SERIES_ID, cur.channel, cur.t, any_value(cur.xs) AS xs,
           sum(pow(0.5, l.l) * coalesce(prev.xs, 0)) / sum(pow(0.5, l.l)) AS a
    FROM scaled cur CROSS JOIN range(0, 9) AS l(l)
    LEFT JOIN scaled prev ON prev.SERIES_ID = cur.SERIES_ID AND prev.channel = cur.channel AND prev.t = cur.t - l.l
    GROUP BY ALL
)
SELECT g.SERIES_ID AS series_id, w.WEEK_START AS week_start, g.channel, g.xs AS scaled, g.a AS adstock
FROM lagged g JOIN weeks w USING (SERIES_ID, t)
