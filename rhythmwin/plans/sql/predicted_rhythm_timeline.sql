-- The class that most test windows predict for every sample, as longest unbroken stretches.
WITH
scored AS (
    SELECT p.*, list_position(logits, list_max(logits)) - 1 AS pred_id, r.win_sec, r.classes
    FROM predictions p JOIN train_runs r USING (run_id) WHERE len(logits) = len(classes) AND split = 'test'
),
windows AS (
    SELECT run_id, record, fs, pred_id, start_sample AS a, start_sample + CAST(round_even(win_sec * fs, 0) AS BIGINT) AS b
    FROM scored JOIN {build_record_index} USING (record)
    WHERE fs > 0 AND epoch = (SELECT max(epoch) FROM scored o WHERE o.run_id = scored.run_id)
),
cuts AS (
    SELECT *, lead(a) OVER (PARTITION BY run_id, record ORDER BY a) AS b
    FROM (SELECT run_id, record, a FROM windows UNION SELECT run_id, record, b FROM windows)
),
votes AS (
    SELECT c.run_id, c.record, fs, c.a, c.b, pred_id, count(*) AS n
    FROM cuts c JOIN windows w ON w.run_id = c.run_id AND w.record = c.record AND w.a <= c.a AND w.b >= c.b
    GROUP BY ALL
),
best AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY run_id, record, a ORDER BY n DESC, pred_id) = 1),
marked AS (
    SELECT *, CASE WHEN lag(b) OVER w = a AND lag(pred_id) OVER w = pred_id THEN 0 ELSE 1 END AS fresh
    FROM best WINDOW w AS (PARTITION BY run_id, record ORDER BY a)
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY run_id, record ORDER BY a) AS stretch FROM marked)
SELECT run_id, record, min(a) AS start_sample, max(b) AS end_sample, any_value(pred_id) AS label_id,
    any_value(classes[pred_id + 1]) AS label, (max(b) - min(a)) / any_value(fs) AS duration_sec
FROM numbered JOIN train_runs USING (run_id) GROUP BY run_id, record, stretch
