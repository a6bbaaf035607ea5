WITH ids AS (
    SELECT DISTINCT 'noteevents' AS table_name, row_id AS id, subject_id, hadm_id FROM noteevents
    UNION ALL SELECT DISTINCT 'labevents', row_id, subject_id, hadm_id FROM labevents
    UNION ALL SELECT DISTINCT 'diagnoses_icd', row_id, subject_id, hadm_id FROM diagnoses_icd
    UNION ALL SELECT 'admissions', hadm_id, subject_id, hadm_id FROM admissions
),
checked AS (
    SELECT ids.table_name, p.subject_id IS NULL AS unknown_patient,
           ids.hadm_id IS NOT NULL AND a.hadm_id IS NULL AS unknown_admission,
           coalesce(a.subject_id <> ids.subject_id, false) AS wrong_patient
    FROM ids LEFT JOIN patients p USING (subject_id) LEFT JOIN admissions a ON a.hadm_id = ids.hadm_id
)
SELECT table_name, 'unknown_patient' AS rule, count(*) AS rows, count(*) FILTER (unknown_patient) AS violations
FROM checked GROUP BY table_name
UNION ALL
SELECT table_name, 'unknown_admission', count(*), count(*) FILTER (unknown_admission)
FROM checked WHERE table_name <> 'admissions' GROUP BY table_name
UNION ALL
SELECT table_name, 'wrong_patient', count(*), count(*) FILTER (wrong_patient)
FROM checked WHERE table_name <> 'admissions' GROUP BY table_name
