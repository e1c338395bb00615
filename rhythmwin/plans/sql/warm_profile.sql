-- Mean step timings (ms) after warm-up and before the profile limit, per run and epoch.
WITH
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step ORDER BY logged_at DESC) AS rn FROM step_log
    ) WHERE rn = 1
)
SELECT s.run_id, s.epoch, avg(s.data_wait_s) * 1000 AS data_wait_ms, avg(s.to_dev_s) * 1000 AS to_dev_ms,
    avg(s.compute_s) * 1000 AS compute_ms, avg(s.batch_s) * 1000 AS batch_ms
FROM latest s JOIN train_runs r USING (run_id)
WHERE s.step >= r.warmup_batches AND s.step < r.profile_batches
GROUP BY s.run_id, s.epoch
