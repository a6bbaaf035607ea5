-- Share of lab results flagged abnormal per cleaned admission, in [0, 1].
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
), cleaned AS (
  SELECT subject_id, hadm_id, gender, ethnicity, insurance, coalesce(language, 'UNKNOWN') AS language,
         marital_status, admission_type, age_at_admission, t AS cleaned_text, length(t)::BIGINT AS text_chars,
         (CASE WHEN length(t) = 0 THEN 0 ELSE length(t) - length(replace(t, ' ', '')) + 1 END)::BIGINT AS text_tokens, lab_summary, total_labs, abnormal_lab_count, diagnosis_count, top_diagnoses
  FROM (SELECT *, trim(regexp_replace(regexp_replace(coalesce(cleaned_text, ''), chr(0), '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t FROM cohort)
  WHERE length(t) >= 50
)
SELECT hadm_id, greatest(0.0, least(1.0, CASE WHEN total_labs IS NULL OR total_labs = 0 OR abnormal_lab_count IS NULL THEN 0.0
                                             ELSE abnormal_lab_count::DOUBLE / total_labs END)) AS abnormal_lab_ratio
FROM cleaned
