-- Each hormone over the mean of the participant's first three report rows.
WITH cur AS (
  SELECT id, day_in_study, phase, cycle_day,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day_in_study) AS rn, count(*) OVER (PARTITION BY id) AS n_rows FROM cur)
SELECT id, day_in_study,
  CASE WHEN avg(CASE WHEN rn <= 3 THEN lh END) OVER (PARTITION BY id) > 0 THEN lh / avg(CASE WHEN rn <= 3 THEN lh END) OVER (PARTITION BY id) END AS lh_normalized,
  CASE WHEN avg(CASE WHEN rn <= 3 THEN estrogen END) OVER (PARTITION BY id) > 0 THEN estrogen / avg(CASE WHEN rn <= 3 THEN estrogen END) OVER (PARTITION BY id) END AS estrogen_normalized,
  CASE WHEN avg(CASE WHEN rn <= 3 THEN pdg END) OVER (PARTITION BY id) > 0 THEN pdg / avg(CASE WHEN rn <= 3 THEN pdg END) OVER (PARTITION BY id) END AS pdg_normalized
FROM r
