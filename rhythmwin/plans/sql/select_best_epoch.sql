-- Per run, the epoch with the highest val macro F1, the earliest on ties.
WITH scored AS (
    SELECT p.run_id, p.epoch, p.label_id,
        list_position(p.logits, list_max(p.logits)) - 1 AS pred_id, len(r.classes) AS k
    FROM predictions p JOIN train_runs r USING (run_id)
    WHERE p.split = 'val' AND p.logits IS NOT NULL AND len(p.logits) = len(r.classes)
),
groups AS (SELECT run_id, epoch, max(k) AS k FROM scored GROUP BY run_id, epoch),
classes AS (SELECT run_id, epoch, unnest(range(k)) AS c FROM groups),
truth AS (
    SELECT run_id, epoch, label_id AS c, count(*) AS support,
        count(*) FILTER (WHERE pred_id = label_id) AS tp
    FROM scored GROUP BY run_id, epoch, label_id
),
predicted AS (SELECT run_id, epoch, pred_id AS c, count(*) AS predicted FROM scored GROUP BY run_id, epoch, pred_id),
per_class AS (
    SELECT classes.run_id, classes.epoch,
        CASE WHEN coalesce(predicted.predicted, 0) > 0 THEN coalesce(truth.tp, 0) / predicted.predicted ELSE 0 END AS prec,
        CASE WHEN coalesce(truth.support, 0) > 0 THEN coalesce(truth.tp, 0) / truth.support ELSE 0 END AS rec
    FROM classes
    LEFT JOIN truth USING (run_id, epoch, c)
    LEFT JOIN predicted USING (run_id, epoch, c)
),
f1 AS (
    SELECT run_id, epoch, avg(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) AS val_f1
    FROM per_class GROUP BY run_id, epoch
)
SELECT run_id, epoch AS best_epoch, val_f1
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_f1 DESC, epoch) AS rn FROM f1)
WHERE rn = 1
