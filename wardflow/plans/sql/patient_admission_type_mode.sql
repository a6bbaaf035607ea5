-- Most frequent admission type per patient, ties to the smallest value.
WITH c AS (
  SELECT subject_id, admission_type, count(*) AS n FROM admissions GROUP BY subject_id, admission_type
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admission_type IS NULL, n DESC, admission_type) AS rn FROM c
)
SELECT subject_id, coalesce(max(admission_type) FILTER (WHERE rn = 1), 'UNKNOWN') AS label, sum(n)::BIGINT AS admissions
FROM r GROUP BY subject_id
