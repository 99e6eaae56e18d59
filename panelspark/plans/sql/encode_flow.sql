-- Flow answer beside its 0-6 score by exact label match; every row kept.
WITH m(label, score) AS (VALUES ('Not at all', 0), ('Spotting / Very Light', 1), ('Light', 2),
  ('Somewhat Light', 2), ('Moderate', 3), ('Somewhat Heavy', 4), ('Heavy', 5), ('Very Heavy', 6))
SELECT id, day_in_study, submitted_at, flow_volume,
  (SELECT score FROM m WHERE label = flow_volume) AS flow_score
FROM daily_reports
