-- Calendar-year age at admission, 89 and over capped, negative as null.
SELECT a.hadm_id, a.subject_id,
       CASE WHEN year(a.admittime) - year(p.dob) < 0 THEN NULL
            WHEN year(a.admittime) - year(p.dob) >= 89 THEN 89
            ELSE year(a.admittime) - year(p.dob) END::BIGINT AS age_at_admission
FROM admissions a JOIN patients p USING (subject_id)
