-- Profile attributes over each participant's current reports.
WITH cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg)
  FROM daily_reports
  {latest_sheet}
)
SELECT c.id, c.day_in_study, p.age_band, p.height, p.weight, p.weight / ((p.height / 100) * (p.height / 100)) AS bmi
FROM cur c LEFT JOIN participant_profile p ON c.id = p.id
