-- Macro F1 per run, epoch and split, computed again without each subject in turn.
WITH
scored AS (
    SELECT p.run_id, epoch, split, subject_id, label_id, list_position(logits, list_max(logits)) - 1 AS pred_id, len(classes) AS k
    FROM predictions p JOIN train_runs USING (run_id) WHERE len(logits) = len(classes)
),
subjects AS (SELECT DISTINCT run_id, epoch, split, subject_id, k FROM scored),
left_out AS (SELECT * FROM subjects UNION ALL SELECT DISTINCT run_id, epoch, split, NULL, k FROM subjects),
classes AS (SELECT *, unnest(range(k)) AS c FROM left_out),
f1 AS (
    SELECT c.run_id, c.epoch, c.split, c.subject_id, c.c,
        coalesce(2 * count(*) FILTER (s.label_id = c.c AND s.pred_id = c.c)
            / nullif(count(*) FILTER (s.label_id = c.c) + count(*) FILTER (s.pred_id = c.c), 0), 0) AS f1
    FROM classes c LEFT JOIN scored s ON s.run_id = c.run_id AND s.epoch = c.epoch AND s.split = c.split
        AND s.subject_id IS DISTINCT FROM c.subject_id
    GROUP BY ALL
),
macro AS (SELECT run_id, epoch, split, subject_id, avg(f1) AS f1 FROM f1 GROUP BY ALL)
SELECT run_id, epoch, split, count(subject_id) AS subjects, any_value(f1) FILTER (subject_id IS NULL) AS macro_f1,
    CASE WHEN count(subject_id) > 1 THEN sqrt((count(subject_id) - 1) * var_pop(f1) FILTER (subject_id IS NOT NULL)) END AS std_error,
    CASE WHEN count(subject_id) > 1 THEN min(f1) FILTER (subject_id IS NOT NULL) END AS lowest,
    CASE WHEN count(subject_id) > 1 THEN max(f1) FILTER (subject_id IS NOT NULL) END AS highest
FROM macro GROUP BY run_id, epoch, split
