-- Simultaneous submissions: compare the hormones, then the other answers,
-- free text last; nulls lowest.
QUALIFY row_number() OVER (
  PARTITION BY id, day_in_study
  ORDER BY daily_reports.submitted_at DESC,
    CASE WHEN isnan(daily_reports.lh) THEN NULL ELSE daily_reports.lh END DESC NULLS LAST,
    CASE WHEN isnan(daily_reports.estrogen) THEN NULL ELSE daily_reports.estrogen END DESC NULLS LAST,
    CASE WHEN isnan(daily_reports.pdg) THEN NULL ELSE daily_reports.pdg END DESC NULLS LAST,
    daily_reports.study_interval DESC NULLS LAST,
    daily_reports.is_weekend DESC NULLS LAST,
    daily_reports.appetite DESC NULLS LAST,
    daily_reports.exerciselevel DESC NULLS LAST,
    daily_reports.headaches DESC NULLS LAST,
    daily_reports.cramps DESC NULLS LAST,
    daily_reports.sorebreasts DESC NULLS LAST,
    daily_reports.fatigue DESC NULLS LAST,
    daily_reports.sleepissue DESC NULLS LAST,
    daily_reports.moodswing DESC NULLS LAST,
    daily_reports.stress DESC NULLS LAST,
    daily_reports.foodcravings DESC NULLS LAST,
    daily_reports.indigestion DESC NULLS LAST,
    daily_reports.bloating DESC NULLS LAST,
    daily_reports.flow_volume DESC NULLS LAST,
    daily_reports.phase DESC NULLS LAST,
    daily_reports.cycle_day DESC NULLS LAST,
    daily_reports.notes DESC NULLS LAST) = 1
