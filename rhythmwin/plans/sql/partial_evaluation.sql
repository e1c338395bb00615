-- Accuracy and macro F1 on the first 40 batches of val rows per run and epoch, in subject, record, start order.
WITH
prefix AS (
    SELECT * EXCLUDE (rn, batch_size) FROM (
        SELECT p.*, r.batch_size,
            row_number() OVER (PARTITION BY p.run_id, p.epoch ORDER BY p.subject_id, p.record, p.start_sample) AS rn
        FROM predictions p JOIN train_runs r USING (run_id)
        WHERE p.split = 'val' AND p.logits IS NOT NULL AND len(p.logits) = len(r.classes)
    ) WHERE rn <= 40 * batch_size
),
v_scored AS (
    SELECT p.run_id, p.epoch, p.split, p.label_id, p.logits, r.classes, len(r.classes) AS k,
        list_position(p.logits, list_max(p.logits)) - 1 AS pred_id
    FROM prefix p JOIN train_runs r USING (run_id)
    WHERE p.logits IS NOT NULL AND len(p.logits) = len(r.classes)
),
v_groups AS (SELECT run_id, epoch, split, max(k) AS k, any_value(classes) AS classes FROM v_scored GROUP BY run_id, epoch, split),
v_pairs AS (
    SELECT g.run_id, g.epoch, g.split, a.label_id, b.pred_id
    FROM v_groups g, range(g.k) AS a(label_id), range(g.k) AS b(pred_id)
),
v_counts AS (
    SELECT run_id, epoch, split, label_id, pred_id, count(*) AS n FROM v_scored GROUP BY run_id, epoch, split, label_id, pred_id
),
v_cm AS (
    SELECT p.run_id, p.epoch, p.split, p.label_id, p.pred_id, coalesce(c.n, 0) AS n
    FROM v_pairs p LEFT JOIN v_counts c USING (run_id, epoch, split, label_id, pred_id)
),
v_per_class AS (
    SELECT run_id, epoch, split, c,
        sum(n) FILTER (WHERE label_id = c AND pred_id = c) AS tp,
        sum(n) FILTER (WHERE label_id = c) AS support,
        sum(n) FILTER (WHERE pred_id = c) AS predicted
    FROM (SELECT v_cm.*, x.c FROM v_cm, (SELECT DISTINCT label_id AS c FROM v_cm) x)
    WHERE label_id = c OR pred_id = c
    GROUP BY run_id, epoch, split, c
),
v_metrics AS (
    SELECT pc.*, g.k, g.classes,
        CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
        CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec
    FROM v_per_class pc JOIN v_groups g USING (run_id, epoch, split)
    WHERE pc.c < g.k
),
v_f1s AS (
    SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM v_metrics
),
v_summary AS (
    SELECT run_id, epoch, split, sum(support) AS total, sum(tp) AS correct,
        avg(prec) AS macro_p, avg(rec) AS macro_r, avg(f1) AS macro_f1,
        sum(prec * support) / sum(support) AS w_p, sum(rec * support) / sum(support) AS w_r,
        sum(f1 * support) / sum(support) AS weighted_f1
    FROM v_f1s GROUP BY run_id, epoch, split
)
SELECT run_id, epoch, CAST(total AS BIGINT) AS rows, correct / total AS accuracy, macro_f1 FROM v_summary
