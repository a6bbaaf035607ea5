-- First five distinct codes by smallest seq_num (null last) then code; coded-row count.
WITH dx AS (
  SELECT DISTINCT row_id, hadm_id, seq_num, icd9_code FROM diagnoses_icd
), per_code AS (
  SELECT hadm_id, icd9_code, min(seq_num) AS first_seq FROM dx WHERE icd9_code IS NOT NULL GROUP BY hadm_id, icd9_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY first_seq NULLS LAST, icd9_code) AS rn FROM per_code
), tops AS (
  SELECT hadm_id, string_agg(icd9_code, ', ' ORDER BY rn) AS top_diagnoses FROM ranked WHERE rn <= 5 GROUP BY hadm_id
)
SELECT h.hadm_id, coalesce(t.top_diagnoses, '') AS top_diagnoses, count(dx.seq_num)::BIGINT AS diagnosis_count
FROM (SELECT DISTINCT hadm_id FROM dx) h
JOIN dx USING (hadm_id)
LEFT JOIN tops t USING (hadm_id)
GROUP BY h.hadm_id, t.top_diagnoses
