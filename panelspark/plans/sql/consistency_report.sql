-- Per source: participants, overlap with report participants, rows.
WITH main AS (SELECT DISTINCT id FROM daily_reports WHERE id IS NOT NULL)
SELECT 'sleep_episodes' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM sleep_episodes s
UNION ALL
SELECT 'stress_scores' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM stress_scores s
UNION ALL
SELECT 'resting_heart_rate' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM resting_heart_rate s
UNION ALL
SELECT 'active_minutes' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM active_minutes s
UNION ALL
SELECT 'glucose_readings' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM glucose_readings s
UNION ALL
SELECT 'hrv_details' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM hrv_details s
UNION ALL
SELECT 'step_counts' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM step_counts s
UNION ALL
SELECT 'computed_temperature' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM computed_temperature s
UNION ALL
SELECT 'exercise_sessions' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM exercise_sessions s
UNION ALL
SELECT 'participant_profile' AS file, 'OK' AS status, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  count(*) AS records FROM participant_profile s
