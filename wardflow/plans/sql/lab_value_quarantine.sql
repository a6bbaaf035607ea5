-- Every lab row with the reasons it is unusable, routing flag and copies.
WITH r AS (
  SELECT l.row_id,
         concat_ws(',',
           CASE WHEN l.hadm_id IS NULL THEN 'no_admission' END,
           CASE WHEN d.itemid IS NULL THEN 'unknown_item' END,
           CASE WHEN l.value IS NULL OR regexp_full_match(l.value, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'no_value' END,
           CASE WHEN NOT (l.value IS NULL OR regexp_full_match(l.value, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))
                 AND NOT regexp_full_match(regexp_replace(l.value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
                THEN 'non_numeric' END) AS reasons
  FROM labevents l LEFT JOIN (SELECT DISTINCT itemid FROM d_labitems) d USING (itemid)
)
SELECT row_id, any_value(reasons) AS reasons, any_value(reasons) <> '' AS quarantined, (count(*) - 1)::BIGINT AS repeats
FROM r GROUP BY row_id
