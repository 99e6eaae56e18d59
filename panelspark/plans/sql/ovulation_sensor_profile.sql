-- Sensor measures within ten days of the hormone peak, less the participant's mean.
WITH cur AS (
  SELECT id, day_in_study, cycle_day, CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh
  FROM daily_reports
  {latest_sheet}
),
marked AS (
  SELECT *, day_in_study - cycle_day + 1 AS implied, lag(day_in_study) OVER (PARTITION BY id ORDER BY day_in_study) AS previous
  FROM cur WHERE cycle_day >= 1
),
numbered AS (
  SELECT *, count(CASE WHEN previous IS NULL OR implied > previous THEN 1 END) OVER (PARTITION BY id ORDER BY day_in_study) AS cycle FROM marked
),
cycles AS (SELECT *, first_value(implied) OVER (PARTITION BY id, cycle ORDER BY day_in_study) AS cycle_start FROM numbered),
peaks AS (
  SELECT id, cycle_start, day_in_study AS peak_day, cycle_day AS peak_cycle_day, lh AS peak_lh, count(*) OVER (PARTITION BY id, cycle_start) AS readings
  FROM cycles WHERE lh IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, cycle_start ORDER BY lh DESC, day_in_study) = 1
),
days AS (
  SELECT 'nightly_temperature' AS measure, id, sleep_start_day_in_study AS day, avg(CASE WHEN NOT isnan(nightly_temperature) THEN nightly_temperature END) AS v
  FROM (SELECT DISTINCT * FROM computed_temperature) GROUP BY ALL
  UNION ALL
  SELECT 'resting_hr', id, day_in_study, avg(CASE WHEN NOT isnan(value) AND value <> 0 THEN value END) FROM (SELECT DISTINCT * FROM resting_heart_rate) GROUP BY ALL
  UNION ALL
  SELECT 'rmssd', id, day_in_study, avg(CASE WHEN NOT isnan(rmssd) THEN rmssd END) FROM (SELECT DISTINCT * FROM hrv_details) GROUP BY ALL
  UNION ALL
  SELECT 'glucose_value', id, day_in_study, avg(CASE WHEN NOT isnan(glucose_value) THEN glucose_value END) FROM (SELECT DISTINCT * FROM glucose_readings) GROUP BY ALL
),
levelled AS (SELECT measure, id, day, v - avg(v) OVER (PARTITION BY measure, id) AS deviation FROM days WHERE v IS NOT NULL)
SELECT measure, (day - peak_day)::INT AS day_offset, count(*) AS n, avg(deviation) AS mean_deviation, stddev_samp(deviation) AS std_deviation
FROM levelled JOIN peaks USING (id)
WHERE peak_cycle_day BETWEEN 12 AND 16 AND day - peak_day BETWEEN -10 AND 10
GROUP BY ALL
