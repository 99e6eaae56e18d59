-- Missing share of report columns and the screening rules.
WITH cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(lh) THEN NULL ELSE lh END AS lh,
    CASE WHEN isnan(estrogen) THEN NULL ELSE estrogen END AS estrogen,
    CASE WHEN isnan(pdg) THEN NULL ELSE pdg END AS pdg)
  FROM daily_reports
  {latest_sheet}
)
SELECT 'lh' AS column_name, (count(*) - count(lh))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(lh))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(lh)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(lh) > 0 AS any_present FROM cur
UNION ALL
SELECT 'estrogen' AS column_name, (count(*) - count(estrogen))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(estrogen))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(estrogen)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(estrogen) > 0 AS any_present FROM cur
UNION ALL
SELECT 'pdg' AS column_name, (count(*) - count(pdg))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(pdg))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(pdg)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(pdg) > 0 AS any_present FROM cur
UNION ALL
SELECT 'cycle_day' AS column_name, (count(*) - count(cycle_day))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(cycle_day))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(cycle_day)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(cycle_day) > 0 AS any_present FROM cur
UNION ALL
SELECT 'phase' AS column_name, (count(*) - count(phase))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(phase))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(phase)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(phase) > 0 AS any_present FROM cur
UNION ALL
SELECT 'flow_volume' AS column_name, (count(*) - count(flow_volume))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(flow_volume))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(flow_volume)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(flow_volume) > 0 AS any_present FROM cur
UNION ALL
SELECT 'notes' AS column_name, (count(*) - count(notes))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(notes))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(notes)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(notes) > 0 AS any_present FROM cur
UNION ALL
SELECT 'appetite' AS column_name, (count(*) - count(appetite))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(appetite))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(appetite)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(appetite) > 0 AS any_present FROM cur
UNION ALL
SELECT 'exerciselevel' AS column_name, (count(*) - count(exerciselevel))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(exerciselevel))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(exerciselevel)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(exerciselevel) > 0 AS any_present FROM cur
UNION ALL
SELECT 'headaches' AS column_name, (count(*) - count(headaches))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(headaches))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(headaches)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(headaches) > 0 AS any_present FROM cur
UNION ALL
SELECT 'cramps' AS column_name, (count(*) - count(cramps))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(cramps))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(cramps)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(cramps) > 0 AS any_present FROM cur
UNION ALL
SELECT 'sorebreasts' AS column_name, (count(*) - count(sorebreasts))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(sorebreasts))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(sorebreasts)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(sorebreasts) > 0 AS any_present FROM cur
UNION ALL
SELECT 'fatigue' AS column_name, (count(*) - count(fatigue))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(fatigue))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(fatigue)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(fatigue) > 0 AS any_present FROM cur
UNION ALL
SELECT 'sleepissue' AS column_name, (count(*) - count(sleepissue))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(sleepissue))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(sleepissue)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(sleepissue) > 0 AS any_present FROM cur
UNION ALL
SELECT 'moodswing' AS column_name, (count(*) - count(moodswing))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(moodswing))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(moodswing)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(moodswing) > 0 AS any_present FROM cur
UNION ALL
SELECT 'stress' AS column_name, (count(*) - count(stress))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(stress))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(stress)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(stress) > 0 AS any_present FROM cur
UNION ALL
SELECT 'foodcravings' AS column_name, (count(*) - count(foodcravings))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(foodcravings))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(foodcravings)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(foodcravings) > 0 AS any_present FROM cur
UNION ALL
SELECT 'indigestion' AS column_name, (count(*) - count(indigestion))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(indigestion))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(indigestion)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(indigestion) > 0 AS any_present FROM cur
UNION ALL
SELECT 'bloating' AS column_name, (count(*) - count(bloating))::DOUBLE / count(*) AS missing_share,
  (count(*) - count(bloating))::DOUBLE / count(*) > 0.8 AS drop_over_80,
  count(bloating)::DOUBLE / count(*) >= 0.1 AS keep_10_present, count(bloating) > 0 AS any_present FROM cur
