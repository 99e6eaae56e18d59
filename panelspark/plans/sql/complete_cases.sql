-- Current report rows with all three hormones present.
WITH cur AS (
  SELECT id, day_in_study,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
)
SELECT id, day_in_study, lh, estrogen, pdg FROM cur
WHERE lh IS NOT NULL AND estrogen IS NOT NULL AND pdg IS NOT NULL
