-- Current answer sheet per participant-day (latest submission), NaN hormones
-- as null, with the number of distinct rows of the key.
WITH d AS (SELECT DISTINCT * FROM daily_reports),
v AS (SELECT id, day_in_study, count(*)::INT AS versions FROM d GROUP BY id, day_in_study),
cur AS (
  SELECT * FROM daily_reports
  {latest_sheet}
)
SELECT cur.id, cur.day_in_study, study_interval, is_weekend,
       CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
       CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
       CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg,
       appetite, exerciselevel, headaches, cramps, sorebreasts, fatigue, sleepissue,
       moodswing, stress, foodcravings, indigestion, bloating, flow_volume, phase,
       cycle_day, submitted_at, notes, v.versions
FROM cur JOIN v USING (id, day_in_study)
