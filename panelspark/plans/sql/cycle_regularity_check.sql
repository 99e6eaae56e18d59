-- Cycle lengths in the reports beside the claimed regularity.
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
lengths AS (
  SELECT id, lead(cycle_start) OVER (PARTITION BY id ORDER BY cycle_start) - cycle_start AS length
  FROM (SELECT DISTINCT id, cycle_start FROM cycles)
),
claims AS (
  SELECT try_cast(trim(participant_id) AS DOUBLE) AS id, bool_or(coalesce(regular_cycle = 'yes', FALSE)) AS claimed_regular
  FROM cycle_survey GROUP BY 1
)
SELECT l.id, count(*) AS cycles, min(length)::BIGINT AS shortest, max(length)::BIGINT AS longest, avg(length) AS mean_length, any_value(claimed_regular) AS claimed_regular
FROM lengths l LEFT JOIN claims c ON c.id = l.id GROUP BY l.id
