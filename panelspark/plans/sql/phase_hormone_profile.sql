-- Mean hormone levels per reported cycle day.
WITH cur AS (
  SELECT id, day_in_study, phase, cycle_day,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day_in_study) AS rn, count(*) OVER (PARTITION BY id) AS n_rows FROM cur)
SELECT cycle_day, count(DISTINCT id) AS participants,
  avg(lh) AS lh_mean, count(lh) AS lh_n,
  avg(estrogen) AS estrogen_mean, count(estrogen) AS estrogen_n,
  avg(pdg) AS pdg_mean, count(pdg) AS pdg_n
FROM cur WHERE cycle_day IS NOT NULL GROUP BY cycle_day
