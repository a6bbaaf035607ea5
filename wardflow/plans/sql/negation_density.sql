-- Negation cues per token of each normalised note.
WITH notes AS (SELECT DISTINCT row_id, text FROM noteevents), n AS (SELECT row_id, trim(regexp_replace(regexp_replace(coalesce(text, ''), chr(0), '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t FROM notes), c AS (
  SELECT row_id, (CASE WHEN length(t) = 0 THEN 0 ELSE length(t) - length(replace(t, ' ', '')) + 1 END)::BIGINT AS tok, coalesce((SELECT sum((length((' ' || lower(t) || ' ')) - length(replace((' ' || lower(t) || ' '), ' ' || term || ' ', ''))) // (length(term) + 2))
       FROM note_lexicon WHERE lexicon = 'negation'), 0)::BIGINT AS negation_count FROM n
)
SELECT row_id, negation_count, CASE WHEN tok = 0 THEN 0.0 ELSE negation_count::DOUBLE / tok END AS negation_density FROM c
