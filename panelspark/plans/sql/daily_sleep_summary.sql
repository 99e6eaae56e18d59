-- Sleep per participant and start day: longest main sleep, naps, totals.
WITH s AS (SELECT *, coalesce(trim(mainsleep) IN ('True', 'true'), false) AS is_main FROM sleep_episodes),
best AS (
  SELECT id, sleep_start_day_in_study AS day_in_study, minutesasleep, efficiency, minutestofallasleep FROM s WHERE is_main
  QUALIFY row_number() OVER (PARTITION BY id, sleep_start_day_in_study ORDER BY minutesasleep DESC, log_id) = 1
),
agg AS (
  SELECT id, sleep_start_day_in_study AS day_in_study, count(*) AS episodes,
    coalesce(sum(minutesasleep) FILTER (WHERE NOT is_main), 0)::BIGINT AS nap_minutes,
    sum(minutesasleep)::BIGINT AS total_minutes_asleep
  FROM s GROUP BY id, sleep_start_day_in_study
)
SELECT a.id, a.day_in_study, a.episodes, b.minutesasleep AS main_minutes_asleep, b.efficiency AS main_efficiency,
  b.minutestofallasleep AS main_minutes_to_fall_asleep, a.nap_minutes, a.total_minutes_asleep
FROM agg a LEFT JOIN best b USING (id, day_in_study)
