-- Arrival delay in hours per source and participant.
WITH d AS (
  SELECT 'glucose_readings' AS source, id, epoch_us(synced_at - reading_time) / 3.6e9 AS h FROM glucose_readings
  UNION ALL
  SELECT 'daily_reports', r.id,
         epoch_us(r.submitted_at - (p.enrolment_date + r.day_in_study)::TIMESTAMP) / 3.6e9
  FROM daily_reports r JOIN participant_profile p ON r.id = p.id
)
SELECT source, id, count(*) AS rows, count(*) FILTER (WHERE h > 24) AS late_rows, max(h) AS max_delay_hours
FROM d GROUP BY source, id
