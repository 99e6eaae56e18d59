-- Running total of each hormone, null on rows without a reading.
WITH cur AS (
  SELECT id, day_in_study, phase, cycle_day,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day_in_study) AS rn, count(*) OVER (PARTITION BY id) AS n_rows FROM cur)
SELECT id, day_in_study,
  CASE WHEN n_rows >= 2 THEN CASE WHEN lh IS NOT NULL THEN sum(lh) OVER wrun END END AS lh_cumulative,
  CASE WHEN n_rows >= 2 THEN CASE WHEN estrogen IS NOT NULL THEN sum(estrogen) OVER wrun END END AS estrogen_cumulative,
  CASE WHEN n_rows >= 2 THEN CASE WHEN pdg IS NOT NULL THEN sum(pdg) OVER wrun END END AS pdg_cumulative
FROM r
WINDOW w AS (PARTITION BY id ORDER BY day_in_study),
       w7 AS (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       wrun AS (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY id)
