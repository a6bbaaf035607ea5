-- Characters per token and long-note flag per normalised note.
SELECT row_id,
       CASE WHEN tok = 0 THEN 0.0 ELSE chars::DOUBLE / tok END AS chars_per_token,
       (CASE WHEN tok >= 512 THEN 1 ELSE 0 END)::SMALLINT AS long_note_flag
FROM (SELECT row_id, length(t) AS chars, (CASE WHEN length(t) = 0 THEN 0 ELSE length(t) - length(replace(t, ' ', '')) + 1 END)::BIGINT AS tok
      FROM (SELECT DISTINCT row_id, trim(regexp_replace(regexp_replace(coalesce(text, ''), chr(0), '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t FROM noteevents))
