-- Overlapping phase flags from the cycle day; a null day gives 0 everywhere.
SELECT id, day_in_study, submitted_at, cycle_day,
  CASE WHEN cycle_day <= 14 THEN 1 ELSE 0 END AS is_follicular,
  CASE WHEN cycle_day > 14 THEN 1 ELSE 0 END AS is_luteal,
  CASE WHEN cycle_day BETWEEN 12 AND 16 THEN 1 ELSE 0 END AS is_ovulation,
  CASE WHEN cycle_day BETWEEN 1 AND 7 THEN 1 ELSE 0 END AS is_menstruation
FROM daily_reports
