-- Rows breaking each domain rule, per source, with the source's row count.
WITH r AS (
  SELECT 'daily_reports' AS source, 'day_in_study' AS rule, count(*) FILTER (WHERE NOT coalesce(day_in_study >= 1, false)) AS failed, count(*) AS checked FROM daily_reports
  UNION ALL SELECT 'daily_reports', 'lh', count(*) FILTER (WHERE NOT (lh IS NULL OR (isfinite(lh) AND lh > 0 AND lh <= 10000))), count(*) FROM daily_reports
  UNION ALL SELECT 'daily_reports', 'estrogen', count(*) FILTER (WHERE NOT (estrogen IS NULL OR (isfinite(estrogen) AND estrogen > 0 AND estrogen <= 10000))), count(*) FROM daily_reports
  UNION ALL SELECT 'daily_reports', 'pdg', count(*) FILTER (WHERE NOT (pdg IS NULL OR (isfinite(pdg) AND pdg > 0 AND pdg <= 10000))), count(*) FROM daily_reports
  UNION ALL SELECT 'resting_heart_rate', 'value', count(*) FILTER (WHERE NOT coalesce(value BETWEEN 25 AND 220, false)), count(*) FROM resting_heart_rate
  UNION ALL SELECT 'glucose_readings', 'glucose_value', count(*) FILTER (WHERE NOT (glucose_value IS NULL OR glucose_value BETWEEN 1.0 AND 30.0)), count(*) FROM glucose_readings
  UNION ALL SELECT 'glucose_readings', 'day_in_study', count(*) FILTER (WHERE NOT coalesce(day_in_study >= 1, false)), count(*) FROM glucose_readings
  UNION ALL SELECT 'sleep_episodes', 'end_time', count(*) FILTER (WHERE NOT coalesce(end_time > start_time, false)), count(*) FROM sleep_episodes
  UNION ALL SELECT 'sleep_episodes', 'efficiency', count(*) FILTER (WHERE NOT coalesce(efficiency BETWEEN 0 AND 100, false)), count(*) FROM sleep_episodes
)
SELECT source, rule, failed, checked FROM r WHERE failed > 0
