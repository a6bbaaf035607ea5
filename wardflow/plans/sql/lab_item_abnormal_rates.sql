-- Per known item: admission results, abnormal results and share, admissions.
WITH ev AS (
  SELECT DISTINCT l.row_id, l.hadm_id, l.itemid, d.label, l.flag
  FROM labevents l JOIN d_labitems d USING (itemid) WHERE l.hadm_id IS NOT NULL
)
SELECT itemid, label, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE flag = 'abnormal')::BIGINT AS abnormal,
       (count(*) FILTER (WHERE flag = 'abnormal'))::DOUBLE / count(*) AS abnormal_rate,
       count(DISTINCT hadm_id)::BIGINT AS admissions
FROM ev GROUP BY itemid, label
