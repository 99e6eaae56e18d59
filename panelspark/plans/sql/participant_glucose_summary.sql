-- Per participant glucose statistics over the whole study.
SELECT id, count(*) AS readings, avg(glucose_value) AS glucose_value_mean, stddev_samp(glucose_value) AS glucose_value_std,
  min(glucose_value) AS glucose_value_min, max(glucose_value) AS glucose_value_max
FROM glucose_readings GROUP BY id
