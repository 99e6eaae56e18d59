-- Participant-day panel: current reports with each source reduced per day.
WITH cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg)
  FROM daily_reports
  {latest_sheet}
),
g AS (SELECT id, day_in_study, avg(glucose_value) AS glucose_mean, stddev_samp(glucose_value) AS glucose_std,
        min(glucose_value) AS glucose_min, max(glucose_value) AS glucose_max
      FROM (SELECT DISTINCT * FROM glucose_readings) GROUP BY id, day_in_study),
h AS (SELECT id, day_in_study, avg(rmssd) AS hrv_rmssd_mean, stddev_samp(rmssd) AS hrv_rmssd_std,
        avg(low_frequency) AS hrv_low_freq, avg(high_frequency) AS hrv_high_freq
      FROM (SELECT DISTINCT * FROM hrv_details) GROUP BY id, day_in_study),
st AS (SELECT id, day_in_study, coalesce(sum(steps), 0)::BIGINT AS total_steps
       FROM (SELECT DISTINCT * FROM step_counts) GROUP BY id, day_in_study),
r AS (SELECT id, day_in_study, max(value) AS resting_hr FROM resting_heart_rate GROUP BY id, day_in_study),
s AS (SELECT id, day_in_study, max(stress_score) AS stress_score, max(sleep_points) AS sleep_points,
        max(exertion_points) AS exertion_points FROM stress_scores GROUP BY id, day_in_study),
sl AS (SELECT id, sleep_start_day_in_study AS day_in_study, sum(minutesasleep)::BIGINT AS sleep_minutes,
         count(*) AS sleep_episodes FROM (SELECT DISTINCT * FROM sleep_episodes) GROUP BY id, sleep_start_day_in_study),
te AS (SELECT id, sleep_start_day_in_study AS day_in_study, avg(nightly_temperature) AS nightly_temperature
       FROM (SELECT DISTINCT * FROM computed_temperature) GROUP BY id, sleep_start_day_in_study)
SELECT cur.id, cur.day_in_study, study_interval, is_weekend, lh, estrogen, pdg, cycle_day, phase,
  glucose_mean, glucose_std, glucose_min, glucose_max, hrv_rmssd_mean, hrv_rmssd_std, hrv_low_freq, hrv_high_freq,
  total_steps, resting_hr, stress_score, sleep_points, exertion_points, sleep_minutes, sleep_episodes, nightly_temperature
FROM cur
LEFT JOIN g USING (id, day_in_study) LEFT JOIN h USING (id, day_in_study) LEFT JOIN st USING (id, day_in_study)
LEFT JOIN r USING (id, day_in_study) LEFT JOIN s USING (id, day_in_study) LEFT JOIN sl USING (id, day_in_study)
LEFT JOIN te USING (id, day_in_study)
