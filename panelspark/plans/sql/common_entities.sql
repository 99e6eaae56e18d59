-- Participants present in all nine report and sensor tables.
SELECT id, count(DISTINCT src)::INT AS sources FROM (
  SELECT DISTINCT 'daily_reports' AS src, id FROM daily_reports WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'sleep_episodes' AS src, id FROM sleep_episodes WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'stress_scores' AS src, id FROM stress_scores WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'resting_heart_rate' AS src, id FROM resting_heart_rate WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'active_minutes' AS src, id FROM active_minutes WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'glucose_readings' AS src, id FROM glucose_readings WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'hrv_details' AS src, id FROM hrv_details WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'step_counts' AS src, id FROM step_counts WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'computed_temperature' AS src, id FROM computed_temperature WHERE id IS NOT NULL
) GROUP BY id HAVING count(DISTINCT src) = 9
