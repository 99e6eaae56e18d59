-- Daily glucose statistics over distinct readings, with late uploads counted.
SELECT id, day_in_study, count(*) AS readings, count(glucose_value) AS valid,
  avg(glucose_value) AS glucose_mean, stddev_samp(glucose_value) AS glucose_std,
  min(glucose_value) AS glucose_min, max(glucose_value) AS glucose_max,
  count(*) FILTER (WHERE synced_at > reading_time + INTERVAL 24 HOUR) AS late_readings
FROM (SELECT DISTINCT * FROM glucose_readings)
GROUP BY id, day_in_study
