-- Restriction of each sensor source to report participants: what is kept.
WITH main AS (SELECT DISTINCT id FROM daily_reports WHERE id IS NOT NULL)
SELECT 'sleep_episodes' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM sleep_episodes s
UNION ALL
SELECT 'stress_scores' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM stress_scores s
UNION ALL
SELECT 'resting_heart_rate' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM resting_heart_rate s
UNION ALL
SELECT 'active_minutes' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM active_minutes s
UNION ALL
SELECT 'glucose_readings' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM glucose_readings s
UNION ALL
SELECT 'hrv_details' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM hrv_details s
UNION ALL
SELECT 'step_counts' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM step_counts s
UNION ALL
SELECT 'computed_temperature' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM computed_temperature s
UNION ALL
SELECT 'exercise_sessions' AS source, count(DISTINCT s.id) AS patients,
  count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS overlap_with_main,
  coalesce(100.0 * count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) / nullif((SELECT count(*) FROM main), 0), 0) AS overlap_percent,
  (SELECT count(*) FROM main) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS missing_patients,
  count(DISTINCT s.id) - count(DISTINCT CASE WHEN s.id IN (SELECT id FROM main) THEN s.id END) AS extra_patients,
  count(*) AS records,
  count(*) FILTER (WHERE s.id IN (SELECT id FROM main)) AS records_after,
  coalesce(100.0 * (count(*) - count(*) FILTER (WHERE s.id IN (SELECT id FROM main))) / nullif(count(*), 0), 0) AS removed_percent
FROM exercise_sessions s
