-- Admission lab results of known items with their label, one row per row_id.
SELECT DISTINCT l.row_id, l.hadm_id, l.itemid, d.label, l.value, l.valueuom, l.flag, l.charttime
FROM labevents l JOIN d_labitems d USING (itemid)
WHERE l.hadm_id IS NOT NULL
