-- Heart-rate variability and glucose between the start and end of each sleep episode.
WITH hrv AS (
  SELECT id, reading_time, CASE WHEN NOT isnan(rmssd) THEN rmssd END AS rmssd, CASE WHEN NOT isnan(low_frequency) THEN low_frequency END AS lf,
    CASE WHEN NOT isnan(high_frequency) THEN high_frequency END AS hf
  FROM (SELECT DISTINCT * FROM hrv_details)
),
glucose AS (SELECT id, reading_time, glucose_value AS v FROM (SELECT DISTINCT * FROM glucose_readings) WHERE NOT isnan(glucose_value)),
nightly_hrv AS (
  SELECT log_id, count(rmssd) AS n, avg(rmssd) AS rmssd, avg(lf) AS lf, avg(hf) AS hf
  FROM sleep_episodes s JOIN hrv r ON s.id = r.id AND r.reading_time >= s.start_time AND r.reading_time < s.end_time GROUP BY log_id
),
nightly_glucose AS (
  SELECT log_id, count(v) AS n, avg(v) AS mean, min(v) AS low, max(v) AS high
  FROM sleep_episodes s JOIN glucose r ON s.id = r.id AND r.reading_time >= s.start_time AND r.reading_time < s.end_time GROUP BY log_id
)
SELECT s.log_id, s.id, s.sleep_start_day_in_study, coalesce(h.n, 0) AS rmssd_count, h.rmssd AS rmssd_mean, h.lf AS low_frequency_mean,
  h.hf AS high_frequency_mean, coalesce(g.n, 0) AS glucose_count, g.mean AS glucose_mean, g.low AS glucose_min, g.high AS glucose_max
FROM sleep_episodes s LEFT JOIN nightly_hrv h USING (log_id) LEFT JOIN nightly_glucose g USING (log_id)
