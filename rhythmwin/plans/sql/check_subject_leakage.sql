-- Subjects whose evaluation rows fall in more than one split of a run.
SELECT run_id, subject_id, count(DISTINCT split)::BIGINT AS n_splits,
    list_sort(list(DISTINCT split)) AS splits
FROM predictions
GROUP BY run_id, subject_id
HAVING count(DISTINCT split) > 1
