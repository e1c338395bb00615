-- Missing or empty files of every listed record; hea and dat are required, atr and qrs optional.
WITH
listed AS (
    SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS record FROM record_lines WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
wanted AS (
    SELECT l.record, e.ext, e.required FROM listed l,
        (VALUES ('hea', true), ('dat', true), ('atr', false), ('qrs', false)) AS e(ext, required)
),
present AS (SELECT path FROM record_files WHERE size_bytes > 0)
SELECT record, ext, required FROM wanted WHERE 'raw/' || record || '.' || ext NOT IN (SELECT path FROM present)
