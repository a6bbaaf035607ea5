-- Plain decimal values parsed after trimming white space; agreement with valuenum.
WITH v AS (
  SELECT DISTINCT row_id, value, valuenum,
    CASE WHEN regexp_full_match(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
                                  '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
         THEN CAST(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE)
    END AS value_num
  FROM labevents
)
SELECT row_id, value, value_num, (value_num IS NOT DISTINCT FROM valuenum) AS agrees FROM v
