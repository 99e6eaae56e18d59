-- Pearson correlation of each daily sensor feature with each hormone.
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
a AS (SELECT id, day_in_study, avg(sedentary) AS sedentary, avg(lightly) AS lightly, avg(moderately) AS moderately, avg(very) AS very
      FROM active_minutes GROUP BY id, day_in_study),
panel AS (SELECT rows.*, a.sedentary, a.lightly, a.moderately, a.very FROM rows LEFT JOIN a USING (id, day_in_study)),
c AS (
SELECT 'lh' AS target, 'resting_hr' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(resting_hr) < max(resting_hr)
       THEN covar_pop(lh, resting_hr) / (stddev_pop(lh) * stddev_pop(resting_hr)) END AS r
FROM panel WHERE lh IS NOT NULL AND resting_hr IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'stress_score' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(stress_score) < max(stress_score)
       THEN covar_pop(lh, stress_score) / (stddev_pop(lh) * stddev_pop(stress_score)) END AS r
FROM panel WHERE lh IS NOT NULL AND stress_score IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'sleep_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(sleep_points) < max(sleep_points)
       THEN covar_pop(lh, sleep_points) / (stddev_pop(lh) * stddev_pop(sleep_points)) END AS r
FROM panel WHERE lh IS NOT NULL AND sleep_points IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'exertion_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(exertion_points) < max(exertion_points)
       THEN covar_pop(lh, exertion_points) / (stddev_pop(lh) * stddev_pop(exertion_points)) END AS r
FROM panel WHERE lh IS NOT NULL AND exertion_points IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'sedentary' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(sedentary) < max(sedentary)
       THEN covar_pop(lh, sedentary) / (stddev_pop(lh) * stddev_pop(sedentary)) END AS r
FROM panel WHERE lh IS NOT NULL AND sedentary IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'lightly' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(lightly) < max(lightly)
       THEN covar_pop(lh, lightly) / (stddev_pop(lh) * stddev_pop(lightly)) END AS r
FROM panel WHERE lh IS NOT NULL AND lightly IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'moderately' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(moderately) < max(moderately)
       THEN covar_pop(lh, moderately) / (stddev_pop(lh) * stddev_pop(moderately)) END AS r
FROM panel WHERE lh IS NOT NULL AND moderately IS NOT NULL
UNION ALL
SELECT 'lh' AS target, 'very' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(lh) < max(lh) AND min(very) < max(very)
       THEN covar_pop(lh, very) / (stddev_pop(lh) * stddev_pop(very)) END AS r
FROM panel WHERE lh IS NOT NULL AND very IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'resting_hr' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(resting_hr) < max(resting_hr)
       THEN covar_pop(estrogen, resting_hr) / (stddev_pop(estrogen) * stddev_pop(resting_hr)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND resting_hr IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'stress_score' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(stress_score) < max(stress_score)
       THEN covar_pop(estrogen, stress_score) / (stddev_pop(estrogen) * stddev_pop(stress_score)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND stress_score IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'sleep_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(sleep_points) < max(sleep_points)
       THEN covar_pop(estrogen, sleep_points) / (stddev_pop(estrogen) * stddev_pop(sleep_points)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND sleep_points IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'exertion_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(exertion_points) < max(exertion_points)
       THEN covar_pop(estrogen, exertion_points) / (stddev_pop(estrogen) * stddev_pop(exertion_points)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND exertion_points IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'sedentary' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(sedentary) < max(sedentary)
       THEN covar_pop(estrogen, sedentary) / (stddev_pop(estrogen) * stddev_pop(sedentary)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND sedentary IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'lightly' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(lightly) < max(lightly)
       THEN covar_pop(estrogen, lightly) / (stddev_pop(estrogen) * stddev_pop(lightly)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND lightly IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'moderately' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(moderately) < max(moderately)
       THEN covar_pop(estrogen, moderately) / (stddev_pop(estrogen) * stddev_pop(moderately)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND moderately IS NOT NULL
UNION ALL
SELECT 'estrogen' AS target, 'very' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(estrogen) < max(estrogen) AND min(very) < max(very)
       THEN covar_pop(estrogen, very) / (stddev_pop(estrogen) * stddev_pop(very)) END AS r
FROM panel WHERE estrogen IS NOT NULL AND very IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'resting_hr' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(resting_hr) < max(resting_hr)
       THEN covar_pop(pdg, resting_hr) / (stddev_pop(pdg) * stddev_pop(resting_hr)) END AS r
FROM panel WHERE pdg IS NOT NULL AND resting_hr IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'stress_score' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(stress_score) < max(stress_score)
       THEN covar_pop(pdg, stress_score) / (stddev_pop(pdg) * stddev_pop(stress_score)) END AS r
FROM panel WHERE pdg IS NOT NULL AND stress_score IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'sleep_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(sleep_points) < max(sleep_points)
       THEN covar_pop(pdg, sleep_points) / (stddev_pop(pdg) * stddev_pop(sleep_points)) END AS r
FROM panel WHERE pdg IS NOT NULL AND sleep_points IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'exertion_points' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(exertion_points) < max(exertion_points)
       THEN covar_pop(pdg, exertion_points) / (stddev_pop(pdg) * stddev_pop(exertion_points)) END AS r
FROM panel WHERE pdg IS NOT NULL AND exertion_points IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'sedentary' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(sedentary) < max(sedentary)
       THEN covar_pop(pdg, sedentary) / (stddev_pop(pdg) * stddev_pop(sedentary)) END AS r
FROM panel WHERE pdg IS NOT NULL AND sedentary IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'lightly' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(lightly) < max(lightly)
       THEN covar_pop(pdg, lightly) / (stddev_pop(pdg) * stddev_pop(lightly)) END AS r
FROM panel WHERE pdg IS NOT NULL AND lightly IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'moderately' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(moderately) < max(moderately)
       THEN covar_pop(pdg, moderately) / (stddev_pop(pdg) * stddev_pop(moderately)) END AS r
FROM panel WHERE pdg IS NOT NULL AND moderately IS NOT NULL
UNION ALL
SELECT 'pdg' AS target, 'very' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(pdg) < max(pdg) AND min(very) < max(very)
       THEN covar_pop(pdg, very) / (stddev_pop(pdg) * stddev_pop(very)) END AS r
FROM panel WHERE pdg IS NOT NULL AND very IS NOT NULL
)
SELECT target, feature, n, r, abs(r) AS score, r * r AS score_sq FROM c
