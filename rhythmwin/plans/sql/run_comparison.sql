-- Per run: name, best val epoch and its macro F1, and test accuracy and macro F1 over all its test rows.
WITH
names AS (
    SELECT run_id,
        'win' || CAST(trunc(win_sec) AS BIGINT) || 's_stride' || CAST(trunc(stride_sec) AS BIGINT) || 's_' || channels
            || '_' || len(classes) || 'c_' || fmt AS dataset_tag,
        model, batch_size, lr, shuffle, seed
    FROM train_runs
),
run_names AS (
    SELECT run_id, dataset_tag,
        model || '_' || dataset_tag || '_bs' || batch_size || '_lr' || CAST(lr AS VARCHAR)
            || '_shuffle' || CASE WHEN shuffle THEN 1 ELSE 0 END || '_seed' || seed AS run_name
    FROM names
),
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
),
t_scored AS (
    SELECT p.run_id, 0 AS epoch, p.split, p.label_id, p.logits, r.classes, len(r.classes) AS k,
        list_position(p.logits, list_max(p.logits)) - 1 AS pred_id
    FROM predictions p JOIN train_runs r USING (run_id)
    WHERE p.split = 'test' AND p.logits IS NOT NULL AND len(p.logits) = len(r.classes)
),
t_groups AS (SELECT run_id, epoch, split, max(k) AS k, any_value(classes) AS classes FROM t_scored GROUP BY run_id, epoch, split),
t_pairs AS (
    SELECT g.run_id, g.epoch, g.split, a.label_id, b.pred_id
    FROM t_groups g, range(g.k) AS a(label_id), range(g.k) AS b(pred_id)
),
t_counts AS (
    SELECT run_id, epoch, split, label_id, pred_id, count(*) AS n FROM t_scored GROUP BY run_id, epoch, split, label_id, pred_id
),
t_cm AS (
    SELECT p.run_id, p.epoch, p.split, p.label_id, p.pred_id, coalesce(c.n, 0) AS n
    FROM t_pairs p LEFT JOIN t_counts c USING (run_id, epoch, split, label_id, pred_id)
),
t_per_class AS (
    SELECT run_id, epoch, split, c,
        sum(n) FILTER (WHERE label_id = c AND pred_id = c) AS tp,
        sum(n) FILTER (WHERE label_id = c) AS support,
        sum(n) FILTER (WHERE pred_id = c) AS predicted
    FROM (SELECT t_cm.*, x.c FROM t_cm, (SELECT DISTINCT label_id AS c FROM t_cm) x)
    WHERE label_id = c OR pred_id = c
    GROUP BY run_id, epoch, split, c
),
t_metrics AS (
    SELECT pc.*, g.k, g.classes,
        CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
        CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec
    FROM t_per_class pc JOIN t_groups g USING (run_id, epoch, split)
    WHERE pc.c < g.k
),
t_f1s AS (
    SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM t_metrics
),
t_summary AS (
    SELECT run_id, epoch, split, sum(support) AS total, sum(tp) AS correct,
        avg(prec) AS macro_p, avg(rec) AS macro_r, avg(f1) AS macro_f1,
        sum(prec * support) / sum(support) AS w_p, sum(rec * support) / sum(support) AS w_r,
        sum(f1 * support) / sum(support) AS weighted_f1
    FROM t_f1s GROUP BY run_id, epoch, split
),
best AS (
    SELECT run_id, epoch AS best_epoch, macro_f1 AS val_f1 FROM (
        SELECT run_id, epoch, macro_f1, row_number() OVER (PARTITION BY run_id ORDER BY macro_f1 DESC, epoch) AS rn
        FROM summary WHERE split = 'val'
    ) WHERE rn = 1
)
SELECT r.run_id, r.run_name, b.best_epoch, b.val_f1, t.correct / t.total AS test_accuracy, t.macro_f1 AS test_macro_f1
FROM run_names r LEFT JOIN best b USING (run_id) LEFT JOIN t_summary t USING (run_id)
