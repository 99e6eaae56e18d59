-- Highest luteinising-hormone reading of every reported cycle.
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
)
SELECT id, cycle_start::BIGINT AS cycle_start, readings, peak_day, peak_cycle_day, peak_lh, peak_cycle_day BETWEEN 12 AND 16 AS in_ovulation_phase
FROM peaks
