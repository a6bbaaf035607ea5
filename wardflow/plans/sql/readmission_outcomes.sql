SELECT a.hadm_id, a.subject_id, a.hospital_expire_flag = 1 AS died,
       CASE WHEN a.hospital_expire_flag = 1 THEN NULL ELSE n.hadm_id END AS next_hadm_id,
       CASE WHEN a.hospital_expire_flag = 1 THEN NULL
            ELSE (epoch_us(n.admittime) - epoch_us(a.dischtime)) / 86400000000.0 END AS days_to_next,
       CASE WHEN a.hospital_expire_flag = 1 THEN NULL
            ELSE coalesce((epoch_us(n.admittime) - epoch_us(a.dischtime)) / 86400000000.0 <= 30, false) END AS readmitted_30d
FROM admissions a
LEFT JOIN LATERAL (
    SELECT b.hadm_id, b.admittime
    FROM admissions b
    WHERE b.subject_id = a.subject_id AND b.hadm_id <> a.hadm_id AND b.admittime >= a.dischtime
    ORDER BY b.admittime, b.hadm_id
    LIMIT 1
) n ON true
