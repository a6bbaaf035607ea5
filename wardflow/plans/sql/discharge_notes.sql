-- Discharge summaries with an admission, one row per row_id.
SELECT DISTINCT row_id, subject_id, hadm_id, charttime, text
FROM noteevents
WHERE category = 'Discharge summary' AND hadm_id IS NOT NULL
