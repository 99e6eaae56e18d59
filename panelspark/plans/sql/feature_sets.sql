-- Per hormone: is each numeric panel column a feature, and why not.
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
prof AS (
SELECT 'resting_hr' AS feature, count(resting_hr) AS present, count(*) AS n, coalesce(min(resting_hr) = max(resting_hr), true) AS const FROM panel
UNION ALL
SELECT 'stress_score' AS feature, count(stress_score) AS present, count(*) AS n, coalesce(min(stress_score) = max(stress_score), true) AS const FROM panel
UNION ALL
SELECT 'sleep_points' AS feature, count(sleep_points) AS present, count(*) AS n, coalesce(min(sleep_points) = max(sleep_points), true) AS const FROM panel
UNION ALL
SELECT 'responsiveness_points' AS feature, count(responsiveness_points) AS present, count(*) AS n, coalesce(min(responsiveness_points) = max(responsiveness_points), true) AS const FROM panel
UNION ALL
SELECT 'exertion_points' AS feature, count(exertion_points) AS present, count(*) AS n, coalesce(min(exertion_points) = max(exertion_points), true) AS const FROM panel
UNION ALL
SELECT 'sedentary' AS feature, count(sedentary) AS present, count(*) AS n, coalesce(min(sedentary) = max(sedentary), true) AS const FROM panel
UNION ALL
SELECT 'lightly' AS feature, count(lightly) AS present, count(*) AS n, coalesce(min(lightly) = max(lightly), true) AS const FROM panel
UNION ALL
SELECT 'moderately' AS feature, count(moderately) AS present, count(*) AS n, coalesce(min(moderately) = max(moderately), true) AS const FROM panel
UNION ALL
SELECT 'very' AS feature, count(very) AS present, count(*) AS n, coalesce(min(very) = max(very), true) AS const FROM panel
UNION ALL
SELECT 'day_in_study' AS feature, count(day_in_study) AS present, count(*) AS n, coalesce(min(day_in_study) = max(day_in_study), true) AS const FROM panel
UNION ALL
SELECT 'study_interval' AS feature, count(study_interval) AS present, count(*) AS n, coalesce(min(study_interval) = max(study_interval), true) AS const FROM panel
UNION ALL
SELECT 'cycle_day' AS feature, count(cycle_day) AS present, count(*) AS n, coalesce(min(cycle_day) = max(cycle_day), true) AS const FROM panel
UNION ALL
SELECT 'lh' AS feature, count(lh) AS present, count(*) AS n, coalesce(min(lh) = max(lh), true) AS const FROM panel
UNION ALL
SELECT 'estrogen' AS feature, count(estrogen) AS present, count(*) AS n, coalesce(min(estrogen) = max(estrogen), true) AS const FROM panel
UNION ALL
SELECT 'pdg' AS feature, count(pdg) AS present, count(*) AS n, coalesce(min(pdg) = max(pdg), true) AS const FROM panel
),
t(target) AS (VALUES ('lh'), ('estrogen'), ('pdg')),
d AS (
  SELECT t.target, prof.feature,
    CASE WHEN prof.feature = t.target THEN 'target'
         WHEN prof.feature IN ('day_in_study', 'study_interval', 'lh', 'estrogen', 'pdg') THEN 'excluded'
         WHEN const THEN 'constant'
         WHEN (n - present)::DOUBLE / n > 0.8 THEN 'sparse' END AS reason
  FROM t, prof
)
SELECT target, feature, reason IS NULL AS kept, reason FROM d
