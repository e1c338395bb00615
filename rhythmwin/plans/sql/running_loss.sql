-- Running row-weighted mean loss per run and epoch; of a step logged twice the later row counts.
WITH steps AS (
    SELECT run_id, epoch, step, arg_max(loss, logged_at) AS loss, arg_max(batch_rows, logged_at) AS batch_rows
    FROM step_log GROUP BY run_id, epoch, step
)
SELECT run_id, epoch, step,
    sum(loss * batch_rows) OVER w / greatest(sum(batch_rows) OVER w, 1) AS running_loss
FROM steps
WINDOW w AS (PARTITION BY run_id, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
