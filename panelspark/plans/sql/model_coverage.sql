-- Participants with at least five labelled current rows.
WITH cur AS (
  SELECT id, day_in_study, phase, cycle_day,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day_in_study) AS rn, count(*) OVER (PARTITION BY id) AS n_rows FROM cur),
per AS (SELECT id, count(*) AS n FROM cur WHERE lh IS NOT NULL GROUP BY id)
SELECT count(*) AS patients, count(*) FILTER (WHERE n >= 5) AS with_model,
  coalesce(100.0 * count(*) FILTER (WHERE n >= 5) / nullif(count(*), 0), 0) AS percent FROM per
