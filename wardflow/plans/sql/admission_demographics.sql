-- Admissions joined to patients, values as stored.
SELECT a.subject_id, a.hadm_id, p.gender, a.ethnicity, a.insurance, a.language, a.marital_status,
       a.admission_type, a.admittime,
       CASE WHEN year(a.admittime) - year(p.dob) < 0 THEN NULL
            WHEN year(a.admittime) - year(p.dob) >= 89 THEN 89
            ELSE year(a.admittime) - year(p.dob) END::BIGINT AS age_at_admission
FROM admissions a JOIN patients p USING (subject_id)
