-- Per run and epoch: steps, epoch loss, mean batch time, throughput and warm-up step time.
WITH
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step ORDER BY logged_at DESC) AS rn FROM step_log
    ) WHERE rn = 1
),
intervals AS (
    SELECT s.run_id, s.epoch, CAST(ceil(s.step / r.log_every) AS BIGINT) AS interval, any_value(r.batch_size) AS batch_size,
        avg(s.batch_s) * 1000 AS batch_ms, bool_or(s.step % r.log_every = 0) AS closed
    FROM latest s JOIN train_runs r USING (run_id)
    GROUP BY s.run_id, s.epoch, CAST(ceil(s.step / r.log_every) AS BIGINT)
),
rates AS (
    SELECT run_id, epoch, avg(CASE WHEN batch_ms > 0 THEN batch_size / (batch_ms / 1000) ELSE 0.0 END) AS rate
    FROM intervals WHERE closed GROUP BY run_id, epoch
),
base AS (
    SELECT run_id, epoch, count(DISTINCT step) AS steps,
        sum(loss * batch_rows) / greatest(sum(batch_rows), 1) AS train_loss, avg(batch_s) * 1000 AS batch_ms
    FROM latest GROUP BY run_id, epoch
),
warm AS (
    SELECT s.run_id, s.epoch, avg(s.data_wait_s + s.to_dev_s + s.compute_s) * 1000 AS warm_ms
    FROM latest s JOIN train_runs r USING (run_id)
    WHERE s.step >= r.warmup_batches AND s.step < r.profile_batches
    GROUP BY s.run_id, s.epoch
)
SELECT b.run_id, b.epoch, b.steps, b.train_loss, b.batch_ms, rt.rate AS samples_per_sec, w.warm_ms
FROM base b LEFT JOIN rates rt USING (run_id, epoch) LEFT JOIN warm w USING (run_id, epoch)
