-- Non-null and unmapped labels of each encoded report column.
WITH sym(label) AS (VALUES ('Not at all'), ('Very Low/Little'), ('Very Low'), ('Low'), ('Moderate'), ('High'),
  ('Very High'), ('0'), ('1'), ('2'), ('3'), ('4'), ('5')),
flow(label) AS (VALUES ('Not at all'), ('Spotting / Very Light'), ('Light'), ('Somewhat Light'), ('Moderate'),
  ('Somewhat Heavy'), ('Heavy'), ('Very Heavy')),
u AS (
  SELECT 'appetite' AS column_name, appetite AS v, appetite IN (SELECT label FROM sym) AS ok FROM daily_reports
  UNION ALL SELECT 'exerciselevel', exerciselevel, exerciselevel IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'headaches', headaches, headaches IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'cramps', cramps, cramps IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'sorebreasts', sorebreasts, sorebreasts IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'fatigue', fatigue, fatigue IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'sleepissue', sleepissue, sleepissue IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'moodswing', moodswing, moodswing IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'stress', stress, stress IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'foodcravings', foodcravings, foodcravings IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'indigestion', indigestion, indigestion IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'bloating', bloating, bloating IN (SELECT label FROM sym) FROM daily_reports
  UNION ALL SELECT 'flow_volume', flow_volume, flow_volume IN (SELECT label FROM flow) FROM daily_reports
)
SELECT column_name, count(v) AS non_null,
  count(v) FILTER (WHERE NOT ok) AS unmapped,
  coalesce(list_sort(list_distinct(list(v) FILTER (WHERE NOT ok))), []::VARCHAR[]) AS unmapped_values
FROM u GROUP BY column_name
