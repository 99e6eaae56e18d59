-- Glucose from 60 minutes before each workout to 120 minutes after it, per activity and cycle phase.
WITH cur AS (SELECT id, day_in_study, cycle_day FROM daily_reports {latest_sheet}),
readings AS (SELECT id, reading_time AS t, glucose_value AS v FROM (SELECT DISTINCT * FROM glucose_readings) WHERE NOT isnan(glucose_value)),
workouts AS (SELECT *, start_time + to_microseconds(duration * 1000) AS end_time FROM exercise_sessions),
before AS (
  SELECT log_id, avg(v) AS mean FROM workouts w JOIN readings r ON w.id = r.id AND t >= start_time - INTERVAL 60 MINUTE AND t < start_time GROUP BY log_id
),
after AS (
  SELECT log_id, avg(v) AS mean, min(v) AS low FROM workouts w JOIN readings r ON w.id = r.id AND t >= end_time AND t < end_time + INTERVAL 120 MINUTE GROUP BY log_id
)
SELECT w.activity_name, CASE WHEN cycle_day <= 14 THEN 'follicular' WHEN cycle_day > 14 THEN 'luteal' ELSE 'unknown' END AS phase,
  count(*) AS workouts, count(DISTINCT w.id) AS participants, avg(b.mean) AS mean_before, avg(a.mean) AS mean_after, min(a.low) AS lowest_after
FROM workouts w JOIN before b USING (log_id) JOIN after a USING (log_id)
LEFT JOIN cur ON cur.id = w.id AND cur.day_in_study = w.start_day_in_study
GROUP BY ALL
