-- Rhythm-change markers: the note stripped of Unicode white space starts with '('.
WITH notes AS (
    SELECT DISTINCT record, ann_idx, sample,
        regexp_replace(
            coalesce(aux_note, ''),
            '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'
        ) AS note
    FROM annotations
)
SELECT record, ann_idx, sample, substr(note, 2) AS label
FROM notes
WHERE starts_with(note, '(')
