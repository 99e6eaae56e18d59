-- Rows, columns and distinct participants of every study source.
SELECT 'daily_reports' AS source, 'OK' AS status, count(*) AS records, 24 AS columns, count(DISTINCT id) AS patients FROM daily_reports
UNION ALL SELECT 'sleep_episodes', 'OK', count(*), 14, count(DISTINCT id) FROM sleep_episodes
UNION ALL SELECT 'stress_scores', 'OK', count(*), 8, count(DISTINCT id) FROM stress_scores
UNION ALL SELECT 'resting_heart_rate', 'OK', count(*), 4, count(DISTINCT id) FROM resting_heart_rate
UNION ALL SELECT 'active_minutes', 'OK', count(*), 6, count(DISTINCT id) FROM active_minutes
UNION ALL SELECT 'glucose_readings', 'OK', count(*), 5, count(DISTINCT id) FROM glucose_readings
UNION ALL SELECT 'hrv_details', 'OK', count(*), 7, count(DISTINCT id) FROM hrv_details
UNION ALL SELECT 'step_counts', 'OK', count(*), 4, count(DISTINCT id) FROM step_counts
UNION ALL SELECT 'computed_temperature', 'OK', count(*), 7, count(DISTINCT id) FROM computed_temperature
UNION ALL SELECT 'exercise_sessions', 'OK', count(*), 11, count(DISTINCT id) FROM exercise_sessions
UNION ALL SELECT 'participant_profile', 'OK', count(*), 5, count(DISTINCT id) FROM participant_profile
UNION ALL SELECT 'cycle_survey', 'OK', count(*), 5, count(DISTINCT participant_id) FROM cycle_survey
