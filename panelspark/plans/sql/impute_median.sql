-- Exact training medians (ids not divisible by 5) and nulls they fill.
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
SELECT 'resting_hr' AS feature, (SELECT median(resting_hr::DOUBLE) FROM rows WHERE id % 5 <> 0) AS median,
  CASE WHEN (SELECT median(resting_hr::DOUBLE) FROM rows WHERE id % 5 <> 0) IS NULL THEN 0
       ELSE (SELECT count(*) FROM rows WHERE resting_hr IS NULL) END AS filled
UNION ALL
SELECT 'stress_score' AS feature, (SELECT median(stress_score::DOUBLE) FROM rows WHERE id % 5 <> 0) AS median,
  CASE WHEN (SELECT median(stress_score::DOUBLE) FROM rows WHERE id % 5 <> 0) IS NULL THEN 0
       ELSE (SELECT count(*) FROM rows WHERE stress_score IS NULL) END AS filled
UNION ALL
SELECT 'sleep_points' AS feature, (SELECT median(sleep_points::DOUBLE) FROM rows WHERE id % 5 <> 0) AS median,
  CASE WHEN (SELECT median(sleep_points::DOUBLE) FROM rows WHERE id % 5 <> 0) IS NULL THEN 0
       ELSE (SELECT count(*) FROM rows WHERE sleep_points IS NULL) END AS filled
UNION ALL
SELECT 'exertion_points' AS feature, (SELECT median(exertion_points::DOUBLE) FROM rows WHERE id % 5 <> 0) AS median,
  CASE WHEN (SELECT median(exertion_points::DOUBLE) FROM rows WHERE id % 5 <> 0) IS NULL THEN 0
       ELSE (SELECT count(*) FROM rows WHERE exertion_points IS NULL) END AS filled
UNION ALL
SELECT 'cycle_day' AS feature, (SELECT median(cycle_day::DOUBLE) FROM rows WHERE id % 5 <> 0) AS median,
  CASE WHEN (SELECT median(cycle_day::DOUBLE) FROM rows WHERE id % 5 <> 0) IS NULL THEN 0
       ELSE (SELECT count(*) FROM rows WHERE cycle_day IS NULL) END AS filled
