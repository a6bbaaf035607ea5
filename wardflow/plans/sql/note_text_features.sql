-- All per-note text features over normalised text.
WITH notes AS (SELECT DISTINCT row_id, text FROM noteevents), n AS (SELECT row_id, trim(regexp_replace(regexp_replace(coalesce(text, ''), chr(0), '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t FROM notes), f AS (
  SELECT row_id, length(t)::BIGINT AS text_chars, (CASE WHEN length(t) = 0 THEN 0 ELSE length(t) - length(replace(t, ' ', '')) + 1 END)::BIGINT AS text_tokens,
         coalesce(len(regexp_extract_all(t, '[^.!?\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][^.!?]*')), 0)::BIGINT AS sentences,
         (
      coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(t), '[\p{L}\p{N}_]+')) AS w(tok)
                WHERE tok IN (SELECT term FROM note_lexicon WHERE lexicon = 'chronic_disease' AND NOT contains(term, ' '))), 0)
    + coalesce((SELECT sum((length(lower(t)) - length(replace(lower(t), term, ''))) // length(term))
                FROM note_lexicon WHERE lexicon = 'chronic_disease' AND contains(term, ' ')), 0))::BIGINT AS kw_chronic_disease,
         (
      coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(t), '[\p{L}\p{N}_]+')) AS w(tok)
                WHERE tok IN (SELECT term FROM note_lexicon WHERE lexicon = 'symptom' AND NOT contains(term, ' '))), 0)
    + coalesce((SELECT sum((length(lower(t)) - length(replace(lower(t), term, ''))) // length(term))
                FROM note_lexicon WHERE lexicon = 'symptom' AND contains(term, ' ')), 0))::BIGINT AS kw_symptoms,
         (
      coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(t), '[\p{L}\p{N}_]+')) AS w(tok)
                WHERE tok IN (SELECT term FROM note_lexicon WHERE lexicon = 'medication' AND NOT contains(term, ' '))), 0)
    + coalesce((SELECT sum((length(lower(t)) - length(replace(lower(t), term, ''))) // length(term))
                FROM note_lexicon WHERE lexicon = 'medication' AND contains(term, ' ')), 0))::BIGINT AS kw_medications,
         coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(t), '[a-z][a-z\-]{2,}')) AS t(tok)
       WHERE EXISTS (SELECT 1 FROM note_lexicon WHERE lexicon = 'med_suffix' AND ends_with(tok, term))), 0)::BIGINT AS kw_med_suffix_hits,
         (CASE WHEN EXISTS (SELECT 1 FROM note_lexicon WHERE lexicon = 'section_allergies'
       AND regexp_matches(lower(t), '(^|[^\p{L}\p{N}_])' || term || '([^\p{L}\p{N}_]|$)')) THEN 1 ELSE 0 END)::TINYINT AS has_allergies_section,
         (CASE WHEN EXISTS (SELECT 1 FROM note_lexicon WHERE lexicon = 'section_medications'
       AND regexp_matches(lower(t), '(^|[^\p{L}\p{N}_])' || term || '([^\p{L}\p{N}_]|$)')) THEN 1 ELSE 0 END)::TINYINT AS has_medications_section,
         (CASE WHEN EXISTS (SELECT 1 FROM note_lexicon WHERE lexicon = 'section_hospital_course'
       AND regexp_matches(lower(t), '(^|[^\p{L}\p{N}_])' || term || '([^\p{L}\p{N}_]|$)')) THEN 1 ELSE 0 END)::TINYINT AS has_brief_hospital_course,
         coalesce((SELECT sum((length((' ' || lower(t) || ' ')) - length(replace((' ' || lower(t) || ' '), ' ' || term || ' ', ''))) // (length(term) + 2))
       FROM note_lexicon WHERE lexicon = 'negation'), 0)::BIGINT AS negation_count
  FROM n
)
SELECT row_id, text_chars, text_tokens,
       CASE WHEN text_tokens = 0 THEN 0.0 ELSE text_chars::DOUBLE / text_tokens END AS chars_per_token,
       (CASE WHEN text_tokens >= 512 THEN 1 ELSE 0 END)::SMALLINT AS long_note_flag,
       sentences, kw_chronic_disease, kw_symptoms, kw_medications, kw_med_suffix_hits,
       has_allergies_section, has_medications_section, has_brief_hospital_course,
       CASE WHEN text_tokens = 0 THEN 0.0 ELSE negation_count::DOUBLE / text_tokens END AS negation_density
FROM f
