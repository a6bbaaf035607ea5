WITH notes AS (SELECT DISTINCT row_id, category, iserror, text FROM noteevents),
measured AS (
    SELECT category, iserror, text,
           trim(regexp_replace(replace(coalesce(text, ''), chr(0), ''),
                '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS norm
    FROM notes
)
SELECT category, count(*) AS notes, count(*) FILTER (length(norm) >= 50) AS usable_notes,
       count(*) FILTER (regexp_matches(text, '\[\*\*[^\]]*\*\*\]')) AS with_markers,
       count(*) FILTER (iserror = 1) AS in_error
FROM measured
GROUP BY category
