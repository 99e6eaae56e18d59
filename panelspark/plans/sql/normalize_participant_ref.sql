-- Typed participant id parsed to an integer; -1 when not a whole number.
SELECT response_id, participant_id,
  CASE WHEN try_cast(trim(participant_id) AS DECIMAL(38, 9)) IS NOT NULL
        AND try_cast(trim(participant_id) AS DECIMAL(38, 9)) = floor(try_cast(trim(participant_id) AS DECIMAL(38, 9)))
       THEN floor(try_cast(trim(participant_id) AS DECIMAL(38, 9)))::BIGINT ELSE -1 END AS id
FROM cycle_survey
