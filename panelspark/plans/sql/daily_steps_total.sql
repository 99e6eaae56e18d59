-- Total steps per participant and day.
SELECT id, day_in_study, coalesce(sum(steps), 0)::BIGINT AS total_steps FROM step_counts GROUP BY id, day_in_study
