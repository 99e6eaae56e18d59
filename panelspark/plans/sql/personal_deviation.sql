-- Personal mean of each hormone and each reading's deviation from it.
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
  CASE WHEN n_rows >= 2 THEN avg(lh) OVER wall END AS lh_personal_mean,
  CASE WHEN n_rows >= 2 THEN lh - avg(lh) OVER wall END AS lh_deviation,
  CASE WHEN n_rows >= 2 THEN avg(estrogen) OVER wall END AS estrogen_personal_mean,
  CASE WHEN n_rows >= 2 THEN estrogen - avg(estrogen) OVER wall END AS estrogen_deviation,
  CASE WHEN n_rows >= 2 THEN avg(pdg) OVER wall END AS pdg_personal_mean,
  CASE WHEN n_rows >= 2 THEN pdg - avg(pdg) OVER wall END AS pdg_deviation
FROM r
WINDOW w AS (PARTITION BY id ORDER BY day_in_study),
       w7 AS (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       wrun AS (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY id)
