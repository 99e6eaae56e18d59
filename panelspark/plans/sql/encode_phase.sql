-- Phase label with its 0-based position among the distinct labels (binary order).
WITH codes AS (
  SELECT phase, (row_number() OVER (ORDER BY phase COLLATE "C") - 1)::INT AS phase_code
  FROM (SELECT DISTINCT phase FROM daily_reports WHERE phase IS NOT NULL)
)
SELECT r.id, r.day_in_study, r.submitted_at, r.phase, codes.phase_code
FROM daily_reports r LEFT JOIN codes ON r.phase = codes.phase
