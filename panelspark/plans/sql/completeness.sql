-- Non-null share of each predictor over the current report panel.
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
)
SELECT 'lh' AS predictor, count(lh) AS present, count(*) AS total, 100.0 * count(lh) / count(*) AS percent FROM rows
UNION ALL
SELECT 'estrogen' AS predictor, count(estrogen) AS present, count(*) AS total, 100.0 * count(estrogen) / count(*) AS percent FROM rows
UNION ALL
SELECT 'pdg' AS predictor, count(pdg) AS present, count(*) AS total, 100.0 * count(pdg) / count(*) AS percent FROM rows
UNION ALL
SELECT 'cycle_day' AS predictor, count(cycle_day) AS present, count(*) AS total, 100.0 * count(cycle_day) / count(*) AS percent FROM rows
UNION ALL
SELECT 'resting_hr' AS predictor, count(resting_hr) AS present, count(*) AS total, 100.0 * count(resting_hr) / count(*) AS percent FROM rows
UNION ALL
SELECT 'stress_score' AS predictor, count(stress_score) AS present, count(*) AS total, 100.0 * count(stress_score) / count(*) AS percent FROM rows
UNION ALL
SELECT 'sleep_points' AS predictor, count(sleep_points) AS present, count(*) AS total, 100.0 * count(sleep_points) / count(*) AS percent FROM rows
UNION ALL
SELECT 'responsiveness_points' AS predictor, count(responsiveness_points) AS present, count(*) AS total, 100.0 * count(responsiveness_points) / count(*) AS percent FROM rows
UNION ALL
SELECT 'exertion_points' AS predictor, count(exertion_points) AS present, count(*) AS total, 100.0 * count(exertion_points) / count(*) AS percent FROM rows
