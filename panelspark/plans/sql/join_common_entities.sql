-- Reports of participants with heart-rate rows, joined to that day's resting rate.
WITH cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg)
  FROM daily_reports
  {latest_sheet}
)
SELECT c.id, c.day_in_study, c.lh, r.value AS resting_hr
FROM cur c LEFT JOIN resting_heart_rate r ON c.id = r.id AND c.day_in_study = r.day_in_study
WHERE c.id IN (SELECT id FROM resting_heart_rate)
