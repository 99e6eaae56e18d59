-- Symptom scores 1 to 7 days before a cycle's start beside those 3 to 9 days after one.
WITH m(label, score) AS (VALUES ('Not at all', 0), ('Very Low/Little', 1), ('Very Low', 1), ('Low', 2),
  ('Moderate', 3), ('High', 4), ('Very High', 5), ('0', 0), ('1', 1), ('2', 2), ('3', 3), ('4', 4), ('5', 5)),
cur AS (SELECT * FROM daily_reports {latest_sheet}),
marked AS (
  SELECT id, day_in_study - cycle_day + 1 AS implied, lag(day_in_study) OVER (PARTITION BY id ORDER BY day_in_study) AS previous FROM cur WHERE cycle_day >= 1
),
starts AS (SELECT id, implied AS start FROM marked WHERE previous IS NULL OR implied > previous),
answers AS (
  UNPIVOT (SELECT id, day_in_study, appetite, exerciselevel, headaches, cramps, sorebreasts, fatigue, sleepissue, moodswing, stress, foodcravings, indigestion, bloating FROM cur)
  ON appetite, exerciselevel, headaches, cramps, sorebreasts, fatigue, sleepissue, moodswing, stress, foodcravings, indigestion, bloating INTO NAME symptom VALUE label
),
sides AS (
  SELECT a.id, symptom, score,
    EXISTS (SELECT 1 FROM starts s WHERE s.id = a.id AND s.start - day_in_study BETWEEN 1 AND 7) AS before,
    EXISTS (SELECT 1 FROM starts s WHERE s.id = a.id AND day_in_study - s.start BETWEEN 3 AND 9) AS after
  FROM answers a JOIN m USING (label)
)
SELECT id, symptom, count(*) FILTER (before) AS before_days, avg(score) FILTER (before) AS before_mean,
  count(*) FILTER (after) AS after_days, avg(score) FILTER (after) AS after_mean
FROM sides WHERE before OR after GROUP BY ALL
