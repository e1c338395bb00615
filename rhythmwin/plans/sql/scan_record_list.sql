-- Record IDs of the record list: blanks, tabs, CR and LF trimmed, empty lines skipped.
SELECT line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS record
FROM record_lines
WHERE regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''
