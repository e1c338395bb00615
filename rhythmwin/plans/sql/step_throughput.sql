-- Mean step timings (ms) and samples per second per closed log interval.
WITH
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step ORDER BY logged_at DESC) AS rn FROM step_log
    ) WHERE rn = 1
),
intervals AS (
    SELECT s.run_id, s.epoch, CAST(ceil(s.step / r.log_every) AS BIGINT) AS interval, any_value(r.batch_size) AS batch_size,
        avg(s.data_wait_s) * 1000 AS data_wait_ms, avg(s.to_dev_s) * 1000 AS to_dev_ms,
        avg(s.compute_s) * 1000 AS compute_ms, avg(s.batch_s) * 1000 AS batch_ms,
        bool_or(s.step % r.log_every = 0) AS closed
    FROM latest s JOIN train_runs r USING (run_id)
    GROUP BY s.run_id, s.epoch, CAST(ceil(s.step / r.log_every) AS BIGINT)
)
SELECT run_id, epoch, interval, data_wait_ms, to_dev_ms, compute_ms, batch_ms,
    CASE WHEN batch_ms > 0 THEN batch_size / (batch_ms / 1000) ELSE 0.0 END AS samples_per_sec
FROM intervals WHERE closed
