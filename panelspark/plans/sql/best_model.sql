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
metrics AS (
  SELECT target, model, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
    sqrt(avg((y - p) * (y - p))) AS rmse,
    CASE WHEN min(y) = max(y) THEN CASE WHEN max(abs(y - p)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
    100 * avg(abs(y - p) / CASE WHEN y = 0 THEN 1 ELSE abs(y) END) AS mape,
    avg(y) AS y_mean, stddev_pop(y) AS y_std
  FROM preds GROUP BY target, model HAVING count(*) >= 2
)
SELECT target, model, r2 FROM metrics
QUALIFY row_number() OVER (PARTITION BY target ORDER BY r2 DESC NULLS LAST, CASE model WHEN 'previous' THEN 1 ELSE 2 END) = 1
