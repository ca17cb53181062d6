-- with: model_base
, frame_weeks AS (SELECT DISTINCT SERIES_ID, t, ORDERS::DOUBLE AS y FROM frame)
, fit AS (
    SELECT e.run_id, e.t, any_value(f.y) AS y, avg(e.expected) AS yh
    FROM expected_week e JOIN frame_weeks f ON f.SERIES_ID = e.series_id AND f.t = e.t
    WHERE e.t < e.n_train GROUP BY e.run_id, e.t
), stats AS (
    SELECT run_id, sum((y - yh) * (y - yh)) AS sse, sum(abs(y - yh)) AS sae, sum(y) AS sy, avg(y) AS my,
           avg(CASE WHEN y <> 0 THEN abs((y - yh) / y) END) AS mape
    FROM fit GROUP BY run_id
), sst AS (
    SELECT f.run_id, sum((f.y - s.my) * (f.y - s.my)) AS sst FROM fit f JOIN stats s USING (run_id) GROUP BY f.run_id
)
SELECT run_id, 'R_Squared' AS metric, CASE WHEN sst = 0 THEN NULL ELSE 1 - sse / sst END AS value FROM stats JOIN sst USING (run_id)
UNION ALL SELECT run_id, 'MAPE', mape FROM stats
UNION ALL SELECT run_id, 'wMAPE', CASE WHEN sy = 0 THEN NULL ELSE sae / sy END FROM stats
