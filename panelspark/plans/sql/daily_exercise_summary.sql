-- Workouts per participant and start day.
SELECT id, start_day_in_study AS day_in_study, count(*) AS sessions,
  sum(duration::DOUBLE) / 60000.0 AS exercise_minutes,
  sum(calories)::BIGINT AS calories,
  sum(averageheartrate::DOUBLE * duration) FILTER (WHERE averageheartrate IS NOT NULL)
    / sum(duration::DOUBLE) FILTER (WHERE averageheartrate IS NOT NULL) AS avg_heart_rate,
  list_sort(list_distinct(list(activity_name))) AS activities
FROM exercise_sessions GROUP BY id, start_day_in_study
