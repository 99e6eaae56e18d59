-- Latest sheet per participant-day with first submission and revisions.
WITH latest AS (
  SELECT * REPLACE (CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh, CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen, CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg)
  FROM daily_reports
  {latest_sheet}
),
submissions AS (
  SELECT id, day_in_study, min(submitted_at) AS first_submitted_at, count(DISTINCT submitted_at)::INT AS revisions
  FROM daily_reports GROUP BY id, day_in_study
)
SELECT l.*, s.first_submitted_at, s.revisions FROM latest l JOIN submissions s USING (id, day_in_study)
