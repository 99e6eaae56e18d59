-- Symptom answers as 0-5 scores by exact label match; every report row kept.
WITH m(label, score) AS (VALUES ('Not at all', 0), ('Very Low/Little', 1), ('Very Low', 1), ('Low', 2),
  ('Moderate', 3), ('High', 4), ('Very High', 5), ('0', 0), ('1', 1), ('2', 2), ('3', 3), ('4', 4), ('5', 5))
SELECT id, day_in_study, submitted_at,
  (SELECT score FROM m WHERE label = appetite) AS appetite,
  (SELECT score FROM m WHERE label = exerciselevel) AS exerciselevel,
  (SELECT score FROM m WHERE label = headaches) AS headaches,
  (SELECT score FROM m WHERE label = cramps) AS cramps,
  (SELECT score FROM m WHERE label = sorebreasts) AS sorebreasts,
  (SELECT score FROM m WHERE label = fatigue) AS fatigue,
  (SELECT score FROM m WHERE label = sleepissue) AS sleepissue,
  (SELECT score FROM m WHERE label = moodswing) AS moodswing,
  (SELECT score FROM m WHERE label = stress) AS stress,
  (SELECT score FROM m WHERE label = foodcravings) AS foodcravings,
  (SELECT score FROM m WHERE label = indigestion) AS indigestion,
  (SELECT score FROM m WHERE label = bloating) AS bloating
FROM daily_reports
