-- Baseline-normalised hormones and their trend features per participant.
WITH cur AS (
  SELECT id, day_in_study,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY day_in_study) AS rn,
         count(*) OVER (PARTITION BY id) AS n_rows
  FROM cur
),
base AS (
  SELECT *,
    avg(CASE WHEN rn <= 3 THEN lh END) OVER (PARTITION BY id) AS b_lh,
    avg(CASE WHEN rn <= 3 THEN estrogen END) OVER (PARTITION BY id) AS b_estrogen,
    avg(CASE WHEN rn <= 3 THEN pdg END) OVER (PARTITION BY id) AS b_pdg
  FROM ranked
),
norm AS (
  SELECT id, day_in_study, n_rows,
    CASE WHEN b_lh > 0 THEN lh / b_lh END AS lh_n,
    CASE WHEN b_estrogen > 0 THEN estrogen / b_estrogen END AS estrogen_n,
    CASE WHEN b_pdg > 0 THEN pdg / b_pdg END AS pdg_n
  FROM base
)
SELECT id, day_in_study,
  lh_n AS lh_normalized,
  CASE WHEN n_rows >= 2 THEN avg(lh_n) OVER w7 END AS lh_normalized_rolling_mean,
  CASE WHEN n_rows >= 2 THEN coalesce(stddev_samp(lh_n) OVER w7, 0) END AS lh_normalized_rolling_std,
  CASE WHEN n_rows >= 2 THEN avg(lh_n) OVER wall END AS lh_normalized_personal_mean,
  CASE WHEN n_rows >= 2 THEN lh_n - avg(lh_n) OVER wall END AS lh_normalized_deviation,
  CASE WHEN n_rows >= 2 THEN coalesce(lh_n - lag(lh_n) OVER w, 0) END AS lh_normalized_daily_change,
  CASE WHEN n_rows >= 2 AND lh_n IS NOT NULL THEN sum(lh_n) OVER wrun END AS lh_normalized_cumulative,
  estrogen_n AS estrogen_normalized,
  CASE WHEN n_rows >= 2 THEN avg(estrogen_n) OVER w7 END AS estrogen_normalized_rolling_mean,
  CASE WHEN n_rows >= 2 THEN coalesce(stddev_samp(estrogen_n) OVER w7, 0) END AS estrogen_normalized_rolling_std,
  CASE WHEN n_rows >= 2 THEN avg(estrogen_n) OVER wall END AS estrogen_normalized_personal_mean,
  CASE WHEN n_rows >= 2 THEN estrogen_n - avg(estrogen_n) OVER wall END AS estrogen_normalized_deviation,
  CASE WHEN n_rows >= 2 THEN coalesce(estrogen_n - lag(estrogen_n) OVER w, 0) END AS estrogen_normalized_daily_change,
  CASE WHEN n_rows >= 2 AND estrogen_n IS NOT NULL THEN sum(estrogen_n) OVER wrun END AS estrogen_normalized_cumulative,
  pdg_n AS pdg_normalized,
  CASE WHEN n_rows >= 2 THEN avg(pdg_n) OVER w7 END AS pdg_normalized_rolling_mean,
  CASE WHEN n_rows >= 2 THEN coalesce(stddev_samp(pdg_n) OVER w7, 0) END AS pdg_normalized_rolling_std,
  CASE WHEN n_rows >= 2 THEN avg(pdg_n) OVER wall END AS pdg_normalized_personal_mean,
  CASE WHEN n_rows >= 2 THEN pdg_n - avg(pdg_n) OVER wall END AS pdg_normalized_deviation,
  CASE WHEN n_rows >= 2 THEN coalesce(pdg_n - lag(pdg_n) OVER w, 0) END AS pdg_normalized_daily_change,
  CASE WHEN n_rows >= 2 AND pdg_n IS NOT NULL THEN sum(pdg_n) OVER wrun END AS pdg_normalized_cumulative
FROM norm
WINDOW w AS (PARTITION BY id ORDER BY day_in_study),
       w7 AS (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       wrun AS (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY id)
