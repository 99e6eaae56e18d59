-- Each hormone over its mean on the first three menstrual-phase rows.
WITH cur AS (
  SELECT id, day_in_study, phase, cycle_day,
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg
  FROM daily_reports
  {latest_sheet}
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day_in_study) AS rn, count(*) OVER (PARTITION BY id) AS n_rows FROM cur),
p AS (
  SELECT *,
    CASE WHEN contains(lower(phase), 'menstruation') THEN 0 WHEN contains(lower(phase), 'menstrual') THEN 1
         WHEN contains(lower(phase), 'period') THEN 2 WHEN contains(lower(phase), 'bleeding') THEN 3 ELSE 4 END AS prio
  FROM r
),
b AS (SELECT *, min(prio) OVER (PARTITION BY id) AS best FROM p),
e AS (SELECT *, (prio = best OR best = 4) AS elig FROM b),
c AS (SELECT *, elig AND sum(CASE WHEN elig THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY day_in_study ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 3 AS in_base FROM e)
SELECT id, day_in_study,
  CASE WHEN avg(CASE WHEN in_base THEN lh END) OVER (PARTITION BY id) > 0 THEN lh / avg(CASE WHEN in_base THEN lh END) OVER (PARTITION BY id) END AS lh_normalized,
  CASE WHEN avg(CASE WHEN in_base THEN estrogen END) OVER (PARTITION BY id) > 0 THEN estrogen / avg(CASE WHEN in_base THEN estrogen END) OVER (PARTITION BY id) END AS estrogen_normalized,
  CASE WHEN avg(CASE WHEN in_base THEN pdg END) OVER (PARTITION BY id) > 0 THEN pdg / avg(CASE WHEN in_base THEN pdg END) OVER (PARTITION BY id) END AS pdg_normalized
FROM c
