-- Tokens per note ending with a drug-name suffix.
WITH notes AS (SELECT DISTINCT row_id, text FROM noteevents)
SELECT row_id, coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(text), '[a-z][a-z\-]{2,}')) AS t(tok)
       WHERE EXISTS (SELECT 1 FROM note_lexicon WHERE lexicon = 'med_suffix' AND ends_with(tok, term))), 0)::BIGINT AS kw_med_suffix_hits FROM notes
