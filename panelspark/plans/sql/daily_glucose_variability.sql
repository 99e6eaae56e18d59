-- Daily glucose mean, sample deviation and std / (mean + 1).
SELECT id, day_in_study, avg(glucose_value) AS glucose_mean, stddev_samp(glucose_value) AS glucose_std,
  stddev_samp(glucose_value) / (avg(glucose_value) + 1) AS glucose_cv
FROM glucose_readings GROUP BY id, day_in_study
