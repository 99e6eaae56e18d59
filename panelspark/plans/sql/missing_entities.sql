-- Report participants each sensor source lacks.
WITH main AS (SELECT DISTINCT id FROM daily_reports WHERE id IS NOT NULL)
SELECT 'sleep_episodes' AS source, m.id FROM main m WHERE m.id NOT IN (SELECT id FROM sleep_episodes WHERE id IS NOT NULL)
UNION ALL
SELECT 'stress_scores' AS source, m.id FROM main m WHERE m.id NOT IN (SELECT id FROM stress_scores WHERE id IS NOT NULL)
UNION ALL
SELECT 'glucose_readings' AS source, m.id FROM main m WHERE m.id NOT IN (SELECT id FROM glucose_readings WHERE id IS NOT NULL)
UNION ALL
SELECT 'hrv_details' AS source, m.id FROM main m WHERE m.id NOT IN (SELECT id FROM hrv_details WHERE id IS NOT NULL)
UNION ALL
SELECT 'computed_temperature' AS source, m.id FROM main m WHERE m.id NOT IN (SELECT id FROM computed_temperature WHERE id IS NOT NULL)
