-- Current reports left-joined with sleep logs, one row per matching log.
WITH cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg)
  FROM daily_reports
  {latest_sheet}
)
SELECT c.id, c.day_in_study, s.log_id, s.minutesasleep, s.efficiency
FROM cur c LEFT JOIN sleep_episodes s ON c.id = s.id AND c.day_in_study = s.sleep_start_day_in_study
