-- Record key, subject and annotated flag of every metadata row.
WITH
flags AS (
    SELECT data_id, subject_id, lower(trim(CAST(annotated AS VARCHAR), ' ' || chr(9) || chr(13) || chr(10))) AS a FROM subject_meta
)
SELECT CAST(data_id AS BIGINT) AS data_id, CASE WHEN data_id IS NOT NULL THEN printf('%03d', data_id) END AS record,
    CAST(subject_id AS VARCHAR) AS subject_id,
    CAST(CASE WHEN a IN ('1', 'true') THEN 1 WHEN a IN ('0', 'false') THEN 0 END AS TINYINT) AS annotated_flag
FROM flags
