-- Rows and participants kept when sources are restricted to report participants.
WITH main AS (SELECT DISTINCT id FROM daily_reports WHERE id IS NOT NULL)
SELECT 'glucose_readings' AS source, count(*) AS rows_before,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS rows_after,
  count(DISTINCT s.id) AS patients_before,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS patients_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM glucose_readings s
UNION ALL
SELECT 'step_counts' AS source, count(*) AS rows_before,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS rows_after,
  count(DISTINCT s.id) AS patients_before,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS patients_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM step_counts s
UNION ALL
SELECT 'sleep_episodes' AS source, count(*) AS rows_before,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS rows_after,
  count(DISTINCT s.id) AS patients_before,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS patients_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM sleep_episodes s
