-- Activity, stress and sleep interaction terms per activity row.
WITH s AS (SELECT DISTINCT * FROM stress_scores),
e AS (
  SELECT id, sleep_start_day_in_study AS day_in_study, efficiency FROM sleep_episodes
  QUALIFY row_number() OVER (PARTITION BY id, sleep_start_day_in_study ORDER BY minutesasleep DESC, log_id) = 1
)
SELECT a.id, a.day_in_study, a.lightly, a.moderately, a.very, s.stress_score, e.efficiency,
  a.lightly + a.moderately + a.very AS total_activity,
  a.very::DOUBLE / (a.lightly + 1) AS intense_ratio,
  s.stress_score::DOUBLE / (e.efficiency + 1) AS stress_sleep_ratio
FROM active_minutes a
LEFT JOIN s ON a.id = s.id AND a.day_in_study = s.day_in_study
LEFT JOIN e ON a.id = e.id AND a.day_in_study = e.day_in_study
