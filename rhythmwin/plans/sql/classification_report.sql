-- Per-class precision, recall, F1 and support, with macro and support-weighted averages.
WITH
scored AS (
    SELECT p.run_id, p.epoch, p.split, p.label_id, p.logits, r.classes, len(r.classes) AS k,
        list_position(p.logits, list_max(p.logits)) - 1 AS pred_id
    FROM predictions p JOIN train_runs r USING (run_id)
    WHERE p.logits IS NOT NULL AND len(p.logits) = len(r.classes)
),
groups AS (SELECT run_id, epoch, split, max(k) AS k, any_value(classes) AS classes FROM scored GROUP BY run_id, epoch, split),
pairs AS (
    SELECT g.run_id, g.epoch, g.split, a.label_id, b.pred_id
    FROM groups g, range(g.k) AS a(label_id), range(g.k) AS b(pred_id)
),
counts AS (
    SELECT run_id, epoch, split, label_id, pred_id, count(*) AS n FROM scored GROUP BY run_id, epoch, split, label_id, pred_id
),
cm AS (
    SELECT p.run_id, p.epoch, p.split, p.label_id, p.pred_id, coalesce(c.n, 0) AS n
    FROM pairs p LEFT JOIN counts c USING (run_id, epoch, split, label_id, pred_id)
),
per_class AS (
    SELECT run_id, epoch, split, c,
        sum(n) FILTER (WHERE label_id = c AND pred_id = c) AS tp,
        sum(n) FILTER (WHERE label_id = c) AS support,
        sum(n) FILTER (WHERE pred_id = c) AS predicted
    FROM (SELECT cm.*, x.c FROM cm, (SELECT DISTINCT label_id AS c FROM cm) x)
    WHERE label_id = c OR pred_id = c
    GROUP BY run_id, epoch, split, c
),
metrics AS (
    SELECT pc.*, g.k, g.classes,
        CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
        CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec
    FROM per_class pc JOIN groups g USING (run_id, epoch, split)
    WHERE pc.c < g.k
),
f1s AS (
    SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM metrics
),
summary AS (
    SELECT run_id, epoch, split, sum(support) AS total, sum(tp) AS correct,
        avg(prec) AS macro_p, avg(rec) AS macro_r, avg(f1) AS macro_f1,
        sum(prec * support) / sum(support) AS w_p, sum(rec * support) / sum(support) AS w_r,
        sum(f1 * support) / sum(support) AS weighted_f1
    FROM f1s GROUP BY run_id, epoch, split
)
SELECT run_id, epoch, split, classes[c + 1] AS label, prec AS precision, rec AS recall, f1, CAST(support AS BIGINT) AS support FROM f1s
UNION ALL
SELECT run_id, epoch, split, 'macro avg', macro_p, macro_r, macro_f1, CAST(total AS BIGINT) FROM summary
UNION ALL
SELECT run_id, epoch, split, 'weighted avg', w_p, w_r, weighted_f1, CAST(total AS BIGINT) FROM summary
