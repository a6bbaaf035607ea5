-- Every note with de-identification markers removed, lengths and marker count.
SELECT DISTINCT row_id,
       regexp_replace(text, '\[\*\*[^\]]*\*\*\]', '', 'g') AS cleaned_text,
       length(text)::BIGINT AS original_length,
       length(regexp_replace(text, '\[\*\*[^\]]*\*\*\]', '', 'g'))::BIGINT AS cleaned_length,
       coalesce(len(regexp_extract_all(text, '\[\*\*[^\]]*\*\*\]')), 0)::BIGINT AS markers
FROM noteevents
