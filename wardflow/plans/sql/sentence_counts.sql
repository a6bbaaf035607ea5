-- Sentences per note: non-blank pieces between runs of '.', '!' and '?'.
SELECT DISTINCT row_id, coalesce(len(regexp_extract_all(text, '[^.!?\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][^.!?]*')), 0)::BIGINT AS sentences
FROM noteevents
