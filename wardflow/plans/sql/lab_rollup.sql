-- First ten distinct labels by earliest event, abnormal and total counts per admission.
WITH ev AS (
  SELECT DISTINCT l.row_id, l.hadm_id, l.itemid, d.label, l.flag, l.charttime
  FROM labevents l JOIN d_labitems d USING (itemid) WHERE l.hadm_id IS NOT NULL
), per_label AS (
  SELECT hadm_id, label, min((charttime, itemid, row_id)) AS first_ev
  FROM ev GROUP BY hadm_id, label
), ranked AS (
  SELECT hadm_id, label, row_number() OVER (PARTITION BY hadm_id ORDER BY first_ev) AS rn FROM per_label
), summary AS (
  SELECT hadm_id, string_agg(label, '; ' ORDER BY rn) AS lab_summary FROM ranked WHERE rn <= 10 GROUP BY hadm_id
), counts AS (
  SELECT hadm_id, count(*) FILTER (WHERE flag = 'abnormal') AS abnormal_lab_count, count(*) AS total_labs
  FROM ev GROUP BY hadm_id
)
SELECT c.hadm_id, s.lab_summary, c.abnormal_lab_count::BIGINT AS abnormal_lab_count, c.total_labs::BIGINT AS total_labs
FROM counts c JOIN summary s USING (hadm_id)
