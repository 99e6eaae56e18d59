-- Daily glucose variability and its spread over the last seven calendar days.
WITH daily AS (
  SELECT id, day_in_study, stddev_samp(v) / (avg(v) + 1) AS glucose_cv
  FROM (SELECT id, day_in_study, CASE WHEN NOT isnan(glucose_value) THEN glucose_value END AS v FROM glucose_readings)
  GROUP BY id, day_in_study
)
SELECT id, day_in_study, glucose_cv, count(glucose_cv) OVER w AS cv_days, avg(glucose_cv) OVER w AS cv_rolling_mean, coalesce(stddev_samp(glucose_cv) OVER w, 0) AS cv_rolling_std
FROM daily WINDOW w AS (PARTITION BY id ORDER BY day_in_study RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
