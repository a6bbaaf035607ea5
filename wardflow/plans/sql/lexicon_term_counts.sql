-- Chronic disease, symptom and medication lexicon hits per note.
WITH notes AS (SELECT DISTINCT row_id, text FROM noteevents)
SELECT row_id, (
      coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS w(tok)
                WHERE tok IN (SELECT term FROM note_lexicon WHERE lexicon = 'chronic_disease' AND NOT contains(term, ' '))), 0)
    + coalesce((SELECT sum((length(lower(text)) - length(replace(lower(text), term, ''))) // length(term))
                FROM note_lexicon WHERE lexicon = 'chronic_disease' AND contains(term, ' ')), 0))::BIGINT AS kw_chronic_disease,
       (
      coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS w(tok)
                WHERE tok IN (SELECT term FROM note_lexicon WHERE lexicon = 'symptom' AND NOT contains(term, ' '))), 0)
    + coalesce((SELECT sum((length(lower(text)) - length(replace(lower(text), term, ''))) // length(term))
                FROM note_lexicon WHERE lexicon = 'symptom' AND contains(term, ' ')), 0))::BIGINT AS kw_symptoms,
       (
      coalesce((SELECT count(*) FROM unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS w(tok)
                WHERE tok IN (SELECT term FROM note_lexicon WHERE lexicon = 'medication' AND NOT contains(term, ' '))), 0)
    + coalesce((SELECT sum((length(lower(text)) - length(replace(lower(text), term, ''))) // length(term))
                FROM note_lexicon WHERE lexicon = 'medication' AND contains(term, ' ')), 0))::BIGINT AS kw_medications
FROM notes
