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
ranked AS (
  SELECT target, model, id,
    rank() OVER (PARTITION BY target, model ORDER BY y) + (count(*) OVER (PARTITION BY target, model, y) - 1) / 2.0 AS ry,
    rank() OVER (PARTITION BY target, model ORDER BY p) + (count(*) OVER (PARTITION BY target, model, p) - 1) / 2.0 AS rp
  FROM preds
),
spear AS (
  SELECT target, model, count(*) AS n,
    CASE WHEN count(*) >= 2 AND min(ry) < max(ry) AND min(rp) < max(rp)
         THEN covar_pop(ry, rp) / (stddev_pop(ry) * stddev_pop(rp)) END AS spearman_r
  FROM ranked GROUP BY target, model
)
SELECT target, model, n, spearman_r FROM spear
