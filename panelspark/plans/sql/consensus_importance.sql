-- Features ranked by mean normalised importance over the two score models.
WITH cur AS (
  SELECT id, day_in_study, study_interval, cycle_day,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
s AS (SELECT DISTINCT * FROM stress_scores),
rows AS (
  SELECT c.*, r.value AS resting_hr, s.stress_score, s.sleep_points, s.responsiveness_points, s.exertion_points
  FROM cur c
  LEFT JOIN resting_heart_rate r ON c.id = r.id AND c.day_in_study = r.day_in_study
  LEFT JOIN s ON c.id = s.id AND c.day_in_study = s.day_in_study
),
c AS (
SELECT 'lh' AS target, 'resting_hr' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(resting_hr) < max(resting_hr)
       THEN covar_pop(lh, resting_hr) / (stddev_pop(lh) * stddev_pop(resting_hr)) END AS r
FROM rows WHERE lh IS NOT NULL AND resting_hr IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'stress_score' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(stress_score) < max(stress_score)
       THEN covar_pop(lh, stress_score) / (stddev_pop(lh) * stddev_pop(stress_score)) END AS r
FROM rows WHERE lh IS NOT NULL AND stress_score IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'sleep_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(sleep_points) < max(sleep_points)
       THEN covar_pop(lh, sleep_points) / (stddev_pop(lh) * stddev_pop(sleep_points)) END AS r
FROM rows WHERE lh IS NOT NULL AND sleep_points IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'exertion_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(exertion_points) < max(exertion_points)
       THEN covar_pop(lh, exertion_points) / (stddev_pop(lh) * stddev_pop(exertion_points)) END AS r
FROM rows WHERE lh IS NOT NULL AND exertion_points IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'cycle_day' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(cycle_day) < max(cycle_day)
       THEN covar_pop(lh, cycle_day) / (stddev_pop(lh) * stddev_pop(cycle_day)) END AS r
FROM rows WHERE lh IS NOT NULL AND cycle_day IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'resting_hr' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(resting_hr) < max(resting_hr)
       THEN covar_pop(estrogen, resting_hr) / (stddev_pop(estrogen) * stddev_pop(resting_hr)) END AS r
FROM rows WHERE estrogen IS NOT NULL AND resting_hr IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'stress_score' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(stress_score) < max(stress_score)
       THEN covar_pop(estrogen, stress_score) / (stddev_pop(estrogen) * stddev_pop(stress_score)) END AS r
FROM rows WHERE estrogen IS NOT NULL AND stress_score IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'sleep_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(sleep_points) < max(sleep_points)
       THEN covar_pop(estrogen, sleep_points) / (stddev_pop(estrogen) * stddev_pop(sleep_points)) END AS r
FROM rows WHERE estrogen IS NOT NULL AND sleep_points IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'exertion_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(exertion_points) < max(exertion_points)
       THEN covar_pop(estrogen, exertion_points) / (stddev_pop(estrogen) * stddev_pop(exertion_points)) END AS r
FROM rows WHERE estrogen IS NOT NULL AND exertion_points IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'cycle_day' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(cycle_day) < max(cycle_day)
       THEN covar_pop(estrogen, cycle_day) / (stddev_pop(estrogen) * stddev_pop(cycle_day)) END AS r
FROM rows WHERE estrogen IS NOT NULL AND cycle_day IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'resting_hr' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(resting_hr) < max(resting_hr)
       THEN covar_pop(pdg, resting_hr) / (stddev_pop(pdg) * stddev_pop(resting_hr)) END AS r
FROM rows WHERE pdg IS NOT NULL AND resting_hr IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'stress_score' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(stress_score) < max(stress_score)
       THEN covar_pop(pdg, stress_score) / (stddev_pop(pdg) * stddev_pop(stress_score)) END AS r
FROM rows WHERE pdg IS NOT NULL AND stress_score IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'sleep_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(sleep_points) < max(sleep_points)
       THEN covar_pop(pdg, sleep_points) / (stddev_pop(pdg) * stddev_pop(sleep_points)) END AS r
FROM rows WHERE pdg IS NOT NULL AND sleep_points IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'exertion_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(exertion_points) < max(exertion_points)
       THEN covar_pop(pdg, exertion_points) / (stddev_pop(pdg) * stddev_pop(exertion_points)) END AS r
FROM rows WHERE pdg IS NOT NULL AND exertion_points IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'cycle_day' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(cycle_day) < max(cycle_day)
       THEN covar_pop(pdg, cycle_day) / (stddev_pop(pdg) * stddev_pop(cycle_day)) END AS r
FROM rows WHERE pdg IS NOT NULL AND cycle_day IS NOT NULL
),
scores AS (
  SELECT 'abs' AS model, target, feature, abs(r) AS score FROM c WHERE r IS NOT NULL
  UNION ALL SELECT 'sq', target, feature, r * r FROM c WHERE r IS NOT NULL
),
imp AS (
  SELECT model, feature, avg(score) AS importance FROM scores GROUP BY model, feature
),
norm AS (
  SELECT model, feature, importance, 100 * importance / sum(importance) OVER (PARTITION BY model) AS importance_normalized FROM imp
)
SELECT feature, avg(importance_normalized) AS average_importance,
  (row_number() OVER (ORDER BY avg(importance_normalized) DESC NULLS LAST, feature))::INT AS rank
FROM norm GROUP BY feature
