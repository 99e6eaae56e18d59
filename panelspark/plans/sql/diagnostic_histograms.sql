-- Forecasts: 'previous' = last earlier reading, 'mean7' = mean of the 7 earlier report rows.
WITH cur AS (
  SELECT id, day_in_study,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
long AS (
  SELECT 'lh' AS target, id, day_in_study, lh AS y,
    last_value(lh IGNORE NULLS) OVER (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_prev,
    avg(lh) OVER (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS p_mean7
  FROM cur
  UNION ALL
  SELECT 'estrogen' AS target, id, day_in_study, estrogen AS y,
    last_value(estrogen IGNORE NULLS) OVER (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_prev,
    avg(estrogen) OVER (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS p_mean7
  FROM cur
  UNION ALL
  SELECT 'pdg' AS target, id, day_in_study, pdg AS y,
    last_value(pdg IGNORE NULLS) OVER (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_prev,
    avg(pdg) OVER (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS p_mean7
  FROM cur
),
preds AS (
  SELECT target, 'previous' AS model, id, day_in_study, y, p_prev AS p FROM long WHERE y IS NOT NULL AND p_prev IS NOT NULL
  UNION ALL
  SELECT target, 'mean7', id, day_in_study, y, p_mean7 FROM long WHERE y IS NOT NULL AND p_mean7 IS NOT NULL
),
s AS (
  SELECT target, model, 'y' AS series, y AS v FROM preds
  UNION ALL SELECT target, model, 'p', p FROM preds
  UNION ALL SELECT target, model, 'residual', y - p FROM preds
),
st AS (
  SELECT target, model, series, count(*) AS n,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM s GROUP BY target, model, series
),
c AS (
  SELECT s.target, s.model, s.series,
    least(floor((v - lo) * 30 / (hi - lo))::INT + 1, 30) AS bin, count(*) AS cnt
  FROM s JOIN st USING (target, model, series) GROUP BY ALL
),
grid AS (SELECT st.*, b.range::INT AS bin FROM st, range(1, 31) b)
SELECT g.target, g.model, g.series, g.bin,
  g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 AS lower,
  CASE WHEN g.bin = 30 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 30 END AS upper,
  CASE WHEN g.series = 'residual' THEN coalesce(c.cnt, 0)::DOUBLE
       ELSE coalesce(c.cnt, 0) / (g.n * (g.hi - g.lo) / 30) END AS value
FROM grid g LEFT JOIN c USING (target, model, series, bin)
