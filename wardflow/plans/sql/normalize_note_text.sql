-- Every note normalised, with characters and whitespace tokens.
SELECT row_id, t AS text_norm, length(t)::BIGINT AS text_chars, (CASE WHEN length(t) = 0 THEN 0 ELSE length(t) - length(replace(t, ' ', '')) + 1 END)::BIGINT AS text_tokens
FROM (SELECT DISTINCT row_id, trim(regexp_replace(regexp_replace(coalesce(text, ''), chr(0), '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t FROM noteevents)
