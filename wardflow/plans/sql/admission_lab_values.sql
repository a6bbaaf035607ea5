WITH readings AS (
    SELECT DISTINCT row_id, hadm_id, itemid, charttime, valuenum, valueuom FROM labevents
    WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND isfinite(valuenum)
)
SELECT hadm_id, itemid, any_value(label) AS label, count(*) AS readings,
       first(valuenum ORDER BY charttime, row_id) AS first_value,
       first(valuenum ORDER BY charttime DESC, row_id DESC) AS last_value,
       min(valuenum) AS min_value, max(valuenum) AS max_value, avg(valuenum) AS mean_value,
       count(DISTINCT valueuom) AS units
FROM readings JOIN d_labitems USING (itemid)
GROUP BY hadm_id, itemid
