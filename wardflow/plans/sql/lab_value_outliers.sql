WITH readings AS (
    SELECT DISTINCT row_id, hadm_id, itemid, valuenum FROM labevents
    WHERE valuenum IS NOT NULL AND isfinite(valuenum)
),
centres AS (SELECT itemid, median(valuenum) AS median FROM readings GROUP BY itemid),
spreads AS (SELECT itemid, median(abs(valuenum - median)) AS mad FROM readings JOIN centres USING (itemid) GROUP BY itemid),
bounds AS (
    SELECT itemid, median, mad, round(median - 5 * mad, 6) AS lower, round(median + 5 * mad, 6) AS upper
    FROM centres JOIN spreads USING (itemid)
)
SELECT row_id, hadm_id, itemid, label, valuenum, median, mad, lower, upper
FROM readings JOIN bounds USING (itemid) LEFT JOIN d_labitems USING (itemid)
WHERE valuenum < lower OR valuenum > upper
