-- Accuracy and macro F1 over all K classes of the run, per run, epoch and split.
WITH scored AS (
    SELECT p.run_id, p.epoch, p.split, p.label_id,
        list_position(p.logits, list_max(p.logits)) - 1 AS pred_id, len(r.classes) AS k
    FROM predictions p JOIN train_runs r USING (run_id)
    WHERE p.logits IS NOT NULL AND len(p.logits) = len(r.classes)
),
groups AS (
    SELECT run_id, epoch, split, max(k) AS k, count(*) AS n,
        count(*) FILTER (WHERE pred_id = label_id) AS correct
    FROM scored GROUP BY run_id, epoch, split
),
classes AS (SELECT run_id, epoch, split, unnest(range(k)) AS c FROM groups),
truth AS (
    SELECT run_id, epoch, split, label_id AS c, count(*) AS support,
        count(*) FILTER (WHERE pred_id = label_id) AS tp
    FROM scored GROUP BY run_id, epoch, split, label_id
),
predicted AS (
    SELECT run_id, epoch, split, pred_id AS c, count(*) AS predicted
    FROM scored GROUP BY run_id, epoch, split, pred_id
),
per_class AS (
    SELECT classes.run_id, classes.epoch, classes.split,
        CASE WHEN coalesce(predicted.predicted, 0) > 0 THEN coalesce(truth.tp, 0) / predicted.predicted ELSE 0 END AS prec,
        CASE WHEN coalesce(truth.support, 0) > 0 THEN coalesce(truth.tp, 0) / truth.support ELSE 0 END AS rec
    FROM classes
    LEFT JOIN truth USING (run_id, epoch, split, c)
    LEFT JOIN predicted USING (run_id, epoch, split, c)
)
SELECT g.run_id, g.epoch, g.split, g.correct / g.n AS accuracy,
    avg(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) AS macro_f1
FROM per_class JOIN groups g USING (run_id, epoch, split)
GROUP BY g.run_id, g.epoch, g.split, g.correct, g.n
