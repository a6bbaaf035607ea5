-- Sorted distinct code set of each admission's top diagnoses.
WITH dx AS (
  SELECT DISTINCT row_id, hadm_id, seq_num, icd9_code FROM diagnoses_icd
), per_code AS (
  SELECT hadm_id, icd9_code, min(seq_num) AS first_seq FROM dx WHERE icd9_code IS NOT NULL GROUP BY hadm_id, icd9_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY first_seq NULLS LAST, icd9_code) AS rn FROM per_code
), tops AS (
  SELECT hadm_id, list(DISTINCT trim(icd9_code)) FILTER (WHERE rn <= 5 AND trim(icd9_code) <> '') AS codes
  FROM ranked GROUP BY hadm_id
)
SELECT h.hadm_id, list_sort(coalesce(t.codes, [])) AS codes, len(coalesce(t.codes, []))::BIGINT AS diagnosis_unique_count
FROM (SELECT DISTINCT hadm_id FROM dx) h LEFT JOIN tops t USING (hadm_id)
