-- Columns kept after dropping free-text columns, with each source's rows.
SELECT 'exercise_sessions' AS source, column_name, (SELECT count(*) FROM exercise_sessions) AS rows
FROM (VALUES ('log_id'), ('id'), ('start_day_in_study'), ('start_time'), ('activity_name'), ('duration'),
             ('calories'), ('averageheartrate'), ('steps'), ('distance')) v(column_name)
UNION ALL
SELECT 'cycle_survey', column_name, (SELECT count(*) FROM cycle_survey)
FROM (VALUES ('response_id'), ('participant_id'), ('regular_cycle'), ('answered_day')) v(column_name)
