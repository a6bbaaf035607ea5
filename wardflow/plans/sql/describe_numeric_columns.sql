-- Count, mean, std, extremes and quartiles of the raw cohort's numeric columns.
WITH cohort_notes AS (
  SELECT DISTINCT row_id, subject_id, hadm_id, text FROM noteevents
  WHERE category = 'Discharge summary' AND hadm_id IS NOT NULL
), cohort_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY coalesce(length(text), -1) DESC, row_id) AS rn
    FROM cohort_notes) WHERE rn = 1
), cohort_note_side AS (
  SELECT hadm_id, subject_id, row_id,
         regexp_replace(text, '\[\*\*[^\]]*\*\*\]', '', 'g') AS cleaned_text,
         length(text)::BIGINT AS original_length,
         length(regexp_replace(text, '\[\*\*[^\]]*\*\*\]', '', 'g'))::BIGINT AS cleaned_length
  FROM cohort_best
), cohort_demo AS (
  SELECT a.subject_id, a.hadm_id, p.gender, a.ethnicity, a.insurance, a.language, a.marital_status,
         a.admission_type, a.admittime,
         CASE WHEN year(a.admittime) - year(p.dob) < 0 THEN NULL
            WHEN year(a.admittime) - year(p.dob) >= 89 THEN 89
            ELSE year(a.admittime) - year(p.dob) END::BIGINT AS age_at_admission
  FROM admissions a JOIN patients p USING (subject_id)
), cohort_ev AS (
  SELECT DISTINCT l.row_id, l.hadm_id, l.itemid, d.label, l.flag, l.charttime
  FROM labevents l JOIN d_labitems d USING (itemid) WHERE l.hadm_id IS NOT NULL
), cohort_labs AS (
  SELECT c.hadm_id, s.lab_summary, c.abnormal_lab_count, c.total_labs FROM (
    SELECT hadm_id, count(*) FILTER (WHERE flag = 'abnormal')::BIGINT AS abnormal_lab_count, count(*)::BIGINT AS total_labs
    FROM cohort_ev GROUP BY hadm_id) c
  JOIN (
    SELECT hadm_id, string_agg(label, '; ' ORDER BY rn) AS lab_summary FROM (
      SELECT hadm_id, label, row_number() OVER (PARTITION BY hadm_id ORDER BY first_ev) AS rn FROM (
        SELECT hadm_id, label, min((charttime, itemid, row_id)) AS first_ev FROM cohort_ev GROUP BY hadm_id, label))
    WHERE rn <= 10 GROUP BY hadm_id) s USING (hadm_id)
), cohort_dx_rows AS (
  SELECT DISTINCT row_id, hadm_id, seq_num, icd9_code FROM diagnoses_icd
), cohort_dx AS (
  SELECT h.hadm_id, coalesce(t.top_diagnoses, '') AS top_diagnoses, h.diagnosis_count FROM (
    SELECT hadm_id, count(seq_num)::BIGINT AS diagnosis_count FROM cohort_dx_rows GROUP BY hadm_id) h
  LEFT JOIN (
    SELECT hadm_id, string_agg(icd9_code, ', ' ORDER BY rn) AS top_diagnoses FROM (
      SELECT hadm_id, icd9_code, row_number() OVER (PARTITION BY hadm_id ORDER BY first_seq NULLS LAST, icd9_code) AS rn FROM (
        SELECT hadm_id, icd9_code, min(seq_num) AS first_seq FROM cohort_dx_rows WHERE icd9_code IS NOT NULL GROUP BY hadm_id, icd9_code))
    WHERE rn <= 5 GROUP BY hadm_id) t USING (hadm_id)
), cohort AS (
  SELECT n.subject_id, n.hadm_id, n.cleaned_text, n.original_length, n.cleaned_length, d.gender, d.ethnicity,
         d.insurance, d.language, d.marital_status, d.admission_type, d.admittime, d.age_at_admission,
         l.lab_summary, l.abnormal_lab_count, l.total_labs, x.top_diagnoses, x.diagnosis_count
  FROM cohort_note_side n
  JOIN cohort_demo d USING (hadm_id, subject_id)
  LEFT JOIN cohort_labs l USING (hadm_id)
  LEFT JOIN cohort_dx x USING (hadm_id)
)
SELECT 'original_length' AS column_name, count(original_length)::BIGINT AS count, avg(original_length::DOUBLE) AS mean, CASE WHEN count(original_length) >= 2 THEN stddev_samp(original_length::DOUBLE) END AS std,
       min(original_length)::DOUBLE AS min, quantile_cont(original_length::DOUBLE, 0.25) AS q1, quantile_cont(original_length::DOUBLE, 0.5) AS median,
       quantile_cont(original_length::DOUBLE, 0.75) AS q3, max(original_length)::DOUBLE AS max FROM cohort
UNION ALL
SELECT 'cleaned_length' AS column_name, count(cleaned_length)::BIGINT AS count, avg(cleaned_length::DOUBLE) AS mean, CASE WHEN count(cleaned_length) >= 2 THEN stddev_samp(cleaned_length::DOUBLE) END AS std,
       min(cleaned_length)::DOUBLE AS min, quantile_cont(cleaned_length::DOUBLE, 0.25) AS q1, quantile_cont(cleaned_length::DOUBLE, 0.5) AS median,
       quantile_cont(cleaned_length::DOUBLE, 0.75) AS q3, max(cleaned_length)::DOUBLE AS max FROM cohort
UNION ALL
SELECT 'age_at_admission' AS column_name, count(age_at_admission)::BIGINT AS count, avg(age_at_admission::DOUBLE) AS mean, CASE WHEN count(age_at_admission) >= 2 THEN stddev_samp(age_at_admission::DOUBLE) END AS std,
       min(age_at_admission)::DOUBLE AS min, quantile_cont(age_at_admission::DOUBLE, 0.25) AS q1, quantile_cont(age_at_admission::DOUBLE, 0.5) AS median,
       quantile_cont(age_at_admission::DOUBLE, 0.75) AS q3, max(age_at_admission)::DOUBLE AS max FROM cohort
UNION ALL
SELECT 'abnormal_lab_count' AS column_name, count(abnormal_lab_count)::BIGINT AS count, avg(abnormal_lab_count::DOUBLE) AS mean, CASE WHEN count(abnormal_lab_count) >= 2 THEN stddev_samp(abnormal_lab_count::DOUBLE) END AS std,
       min(abnormal_lab_count)::DOUBLE AS min, quantile_cont(abnormal_lab_count::DOUBLE, 0.25) AS q1, quantile_cont(abnormal_lab_count::DOUBLE, 0.5) AS median,
       quantile_cont(abnormal_lab_count::DOUBLE, 0.75) AS q3, max(abnormal_lab_count)::DOUBLE AS max FROM cohort
UNION ALL
SELECT 'total_labs' AS column_name, count(total_labs)::BIGINT AS count, avg(total_labs::DOUBLE) AS mean, CASE WHEN count(total_labs) >= 2 THEN stddev_samp(total_labs::DOUBLE) END AS std,
       min(total_labs)::DOUBLE AS min, quantile_cont(total_labs::DOUBLE, 0.25) AS q1, quantile_cont(total_labs::DOUBLE, 0.5) AS median,
       quantile_cont(total_labs::DOUBLE, 0.75) AS q3, max(total_labs)::DOUBLE AS max FROM cohort
UNION ALL
SELECT 'diagnosis_count' AS column_name, count(diagnosis_count)::BIGINT AS count, avg(diagnosis_count::DOUBLE) AS mean, CASE WHEN count(diagnosis_count) >= 2 THEN stddev_samp(diagnosis_count::DOUBLE) END AS std,
       min(diagnosis_count)::DOUBLE AS min, quantile_cont(diagnosis_count::DOUBLE, 0.25) AS q1, quantile_cont(diagnosis_count::DOUBLE, 0.5) AS median,
       quantile_cont(diagnosis_count::DOUBLE, 0.75) AS q3, max(diagnosis_count)::DOUBLE AS max FROM cohort
