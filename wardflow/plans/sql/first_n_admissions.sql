-- The 5000 smallest admission ids of the longest-note table.
WITH d AS (
  SELECT DISTINCT row_id, subject_id, hadm_id, text FROM noteevents
  WHERE category = 'Discharge summary' AND hadm_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hadm_id
           ORDER BY coalesce(length(text), -1) DESC, row_id) AS rn
  FROM d
)
SELECT hadm_id, row_id, subject_id, CAST(length(text) AS BIGINT) AS original_length
FROM r WHERE rn = 1 ORDER BY hadm_id LIMIT 5000
