-- Training mean and population scale, and the scaled mean of held-out rows.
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
st AS (
SELECT 'resting_hr' AS feature, avg(resting_hr::DOUBLE) AS mean,
  CASE WHEN stddev_pop(resting_hr::DOUBLE) = 0 OR stddev_pop(resting_hr::DOUBLE) IS NULL THEN 1.0 ELSE stddev_pop(resting_hr::DOUBLE) END AS scale
FROM rows WHERE id % 5 <> 0
UNION ALL
SELECT 'stress_score' AS feature, avg(stress_score::DOUBLE) AS mean,
  CASE WHEN stddev_pop(stress_score::DOUBLE) = 0 OR stddev_pop(stress_score::DOUBLE) IS NULL THEN 1.0 ELSE stddev_pop(stress_score::DOUBLE) END AS scale
FROM rows WHERE id % 5 <> 0
UNION ALL
SELECT 'sleep_points' AS feature, avg(sleep_points::DOUBLE) AS mean,
  CASE WHEN stddev_pop(sleep_points::DOUBLE) = 0 OR stddev_pop(sleep_points::DOUBLE) IS NULL THEN 1.0 ELSE stddev_pop(sleep_points::DOUBLE) END AS scale
FROM rows WHERE id % 5 <> 0
UNION ALL
SELECT 'exertion_points' AS feature, avg(exertion_points::DOUBLE) AS mean,
  CASE WHEN stddev_pop(exertion_points::DOUBLE) = 0 OR stddev_pop(exertion_points::DOUBLE) IS NULL THEN 1.0 ELSE stddev_pop(exertion_points::DOUBLE) END AS scale
FROM rows WHERE id % 5 <> 0
UNION ALL
SELECT 'cycle_day' AS feature, avg(cycle_day::DOUBLE) AS mean,
  CASE WHEN stddev_pop(cycle_day::DOUBLE) = 0 OR stddev_pop(cycle_day::DOUBLE) IS NULL THEN 1.0 ELSE stddev_pop(cycle_day::DOUBLE) END AS scale
FROM rows WHERE id % 5 <> 0
)
SELECT st.feature, st.mean, st.scale, (CASE st.feature WHEN 'resting_hr' THEN (SELECT avg((resting_hr - st.mean) / st.scale) FROM rows WHERE id % 5 = 0) WHEN 'stress_score' THEN (SELECT avg((stress_score - st.mean) / st.scale) FROM rows WHERE id % 5 = 0) WHEN 'sleep_points' THEN (SELECT avg((sleep_points - st.mean) / st.scale) FROM rows WHERE id % 5 = 0) WHEN 'exertion_points' THEN (SELECT avg((exertion_points - st.mean) / st.scale) FROM rows WHERE id % 5 = 0) WHEN 'cycle_day' THEN (SELECT avg((cycle_day - st.mean) / st.scale) FROM rows WHERE id % 5 = 0) END) AS test_mean FROM st
