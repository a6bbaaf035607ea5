-- Rows, distinct keys and surplus duplicates of each table's identifying column.
SELECT 'patients' AS table_name, 'subject_id' AS key_column, count(*)::BIGINT AS rows, count(DISTINCT subject_id)::BIGINT AS distinct_keys,
       (count(*) - count(DISTINCT subject_id) - max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS duplicates FROM patients
UNION ALL SELECT 'admissions', 'hadm_id', count(*), count(DISTINCT hadm_id), count(*) - count(DISTINCT hadm_id) - max(CASE WHEN hadm_id IS NULL THEN 1 ELSE 0 END) FROM admissions
UNION ALL SELECT 'noteevents', 'row_id', count(*), count(DISTINCT row_id), count(*) - count(DISTINCT row_id) - max(CASE WHEN row_id IS NULL THEN 1 ELSE 0 END) FROM noteevents
UNION ALL SELECT 'labevents', 'row_id', count(*), count(DISTINCT row_id), count(*) - count(DISTINCT row_id) - max(CASE WHEN row_id IS NULL THEN 1 ELSE 0 END) FROM labevents
UNION ALL SELECT 'd_labitems', 'itemid', count(*), count(DISTINCT itemid), count(*) - count(DISTINCT itemid) - max(CASE WHEN itemid IS NULL THEN 1 ELSE 0 END) FROM d_labitems
UNION ALL SELECT 'diagnoses_icd', 'row_id', count(*), count(DISTINCT row_id), count(*) - count(DISTINCT row_id) - max(CASE WHEN row_id IS NULL THEN 1 ELSE 0 END) FROM diagnoses_icd
UNION ALL SELECT 'noteevents', 'hadm_id', count(*), count(DISTINCT hadm_id), count(*) - count(DISTINCT hadm_id) - max(CASE WHEN hadm_id IS NULL THEN 1 ELSE 0 END)
  FROM (SELECT DISTINCT row_id, hadm_id FROM noteevents WHERE category = 'Discharge summary' AND hadm_id IS NOT NULL)
