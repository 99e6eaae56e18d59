-- Runs of days without data: the missing days of each span, numbered and grouped.
WITH present AS (
  SELECT 'daily_reports' AS source, id, day_in_study AS day FROM daily_reports
  UNION ALL
  SELECT 'resting_heart_rate' AS source, id, day_in_study AS day FROM resting_heart_rate
  UNION ALL
  SELECT 'stress_scores' AS source, id, day_in_study AS day FROM stress_scores
  UNION ALL
  SELECT 'active_minutes' AS source, id, day_in_study AS day FROM active_minutes
  UNION ALL
  SELECT 'sleep_episodes' AS source, id, sleep_start_day_in_study AS day FROM sleep_episodes
  UNION ALL
  SELECT 'computed_temperature' AS source, id, sleep_start_day_in_study AS day FROM computed_temperature
  UNION ALL
  SELECT 'glucose_readings' AS source, id, day_in_study AS day FROM glucose_readings
  UNION ALL
  SELECT 'hrv_details' AS source, id, day_in_study AS day FROM hrv_details
  UNION ALL
  SELECT 'step_counts' AS source, id, day_in_study AS day FROM step_counts
),
spans AS (SELECT id, max(day) AS last_day FROM present WHERE day >= 1 GROUP BY id),
expected AS (SELECT source, id, unnest(range(1, last_day + 1)) AS day FROM spans, (SELECT DISTINCT source FROM present)),
missing AS (
  SELECT source, id, day, day - row_number() OVER (PARTITION BY source, id ORDER BY day) AS run
  FROM (SELECT source, id, day FROM expected EXCEPT SELECT source, id, day FROM present)
)
SELECT source, id, min(day)::INT AS gap_start, max(day)::INT AS gap_end, count(*) AS days FROM missing GROUP BY source, id, run
