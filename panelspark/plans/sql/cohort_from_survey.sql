-- Typed ids of participants answering exactly 'yes' to a regular cycle.
SELECT DISTINCT participant_id FROM cycle_survey WHERE regular_cycle = 'yes'
