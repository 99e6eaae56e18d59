-- Distinct non-null values of stress and heart-rate columns per participant.
WITH j AS (
  SELECT s.id, s.stress_score, s.sleep_points, s.responsiveness_points, s.exertion_points, r.value, r.error
  FROM stress_scores s LEFT JOIN resting_heart_rate r ON s.id = r.id AND s.day_in_study = r.day_in_study
), u AS (
  SELECT 'stress_score' AS column_name, id, stress_score::DOUBLE AS v FROM j
  UNION ALL SELECT 'sleep_points', id, sleep_points::DOUBLE FROM j
  UNION ALL SELECT 'responsiveness_points', id, responsiveness_points::DOUBLE FROM j
  UNION ALL SELECT 'exertion_points', id, exertion_points::DOUBLE FROM j
  UNION ALL SELECT 'value', id, value FROM j
  UNION ALL SELECT 'error', id, error FROM j
)
SELECT column_name, id, count(DISTINCT v) AS distinct_values, count(DISTINCT v) <= 1 AS constant
FROM u GROUP BY column_name, id
