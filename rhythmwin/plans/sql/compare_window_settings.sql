-- Kept windows per class under several window lengths and strides, by the manifest's other rules.
WITH
choices(win, stride) AS (VALUES (10.0::DOUBLE, 5.0::DOUBLE), (10.0, 10.0), (30.0, 5.0), (30.0, 10.0), (30.0, 30.0)),
classes(label) AS (VALUES ('N'), ('AFIB'), ('AFL'), ('AT')),
segs AS (SELECT * FROM {build_segments} WHERE label IN (FROM classes) AND fs > 0 AND sig_len > 0),
formats AS (
    SELECT regexp_extract(path, '^raw/([^/]+)[.]hea$', 1) AS record,
        regexp_extract(content, '[.]dat[ \t]+([0-9]+)', 1) AS fmt
    FROM header_files
),
lengths AS (
    SELECT record, max(byte_offset + octet_length(content)) * (CASE fmt WHEN '16' THEN 3 ELSE 4 END) // (6 * n_sig) AS have
    FROM dat_blocks JOIN {build_record_index} USING (record) JOIN formats USING (record) WHERE n_sig > 0 GROUP BY record, fmt, n_sig
),
windows AS (
    SELECT DISTINCT record, fs, win, stride, unnest(range(0, CAST(floor((sig_len / fs - win + 1e-9) / stride) AS BIGINT) + 1)) AS k
    FROM segs, choices
),
touching AS (
    SELECT w.*, s.label, s.start_sample,
        least(s.end_sample, (k * stride + win) * w.fs) - greatest(s.start_sample, k * stride * w.fs) AS covered
    FROM windows w JOIN segs s USING (record) WHERE s.start_sample < (k * stride + win) * w.fs AND s.end_sample > k * stride * w.fs
),
best AS (
    SELECT record, fs, win, stride, k, label, sum(covered) AS covered FROM touching GROUP BY record, fs, win, stride, k, label
    QUALIFY row_number() OVER (PARTITION BY record, win, stride, k ORDER BY sum(covered) DESC, min(start_sample)) = 1
),
kept AS (
    SELECT win, stride, label, count(*) AS n, count(DISTINCT record) AS records FROM best JOIN lengths USING (record)
    WHERE covered / (win * fs) >= 0.6 AND round_even((k * stride + win) * fs, 0) <= have GROUP BY ALL
)
SELECT win AS win_sec, stride AS stride_sec, label, coalesce(n, 0) AS windows, coalesce(records, 0) AS records,
    coalesce(n / sum(n) OVER (PARTITION BY win, stride), 0) AS share
FROM choices CROSS JOIN classes LEFT JOIN kept USING (win, stride, label)
