-- Labelled sample intervals between consecutive rhythm-change markers of every split record.
WITH
header AS (
    SELECT regexp_extract(path, '^raw/([^/]+)\.hea$', 1) AS record,
        list_filter(
            list_transform(string_split(content, chr(10)), lambda l: trim(l, ' ' || chr(9) || chr(13) || chr(10))),
            lambda l: l <> '' AND NOT starts_with(l, '#')
        ) AS lines
    FROM header_files
    WHERE regexp_matches(path, '^raw/[^/]+\.hea$')
),
parsed AS (
    SELECT record, lines, regexp_split_to_array(lines[1], '[ \t]+') AS f FROM header
),
head AS (
    SELECT record,
        TRY_CAST(f[2] AS BIGINT) AS n_sig,
        TRY_CAST(nullif(regexp_extract(coalesce(f[3], ''), '^([0-9.eE+-]+)', 1), '') AS DOUBLE) AS fs,
        TRY_CAST(f[4] AS BIGINT) AS sig_len,
        CASE WHEN regexp_full_match(coalesce(f[5], ''), '[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?') THEN f[5] END AS base_time,
        CAST(try_strptime(f[6], '%d/%m/%Y') AS DATE) AS base_date,
        lines[2:1 + greatest(coalesce(TRY_CAST(f[2] AS BIGINT), 0), 0)] AS channel_lines
    FROM parsed
),
files AS (
    SELECT regexp_extract(path, '^raw/([^/]+)\.([^./]+)$', 1) AS record,
        regexp_extract(path, '^raw/([^/]+)\.([^./]+)$', 2) AS ext, size_bytes > 0 AS nonempty
    FROM record_files
    WHERE regexp_matches(path, '^raw/[^/]+\.[^./]+$')
),
flags AS (
    SELECT record,
        coalesce(bool_or(ext = 'dat' AND nonempty), false) AS has_dat,
        coalesce(bool_or(ext = 'atr' AND nonempty), false) AS has_atr,
        coalesce(bool_or(ext = 'qrs' AND nonempty), false) AS has_qrs
    FROM files GROUP BY record
),
idx AS (
    SELECT h.record, h.record AS path, h.fs, h.n_sig,
        list_transform(h.channel_lines, lambda l: regexp_extract(l, '^[ \t]*(?:[^ \t]+[ \t]+){8}(.*?)[ \t]*$', 1)) AS sig_names,
        h.sig_len,
        CASE WHEN h.fs > 0 AND h.sig_len > 0 THEN h.sig_len / h.fs END AS duration_sec,
        coalesce(fl.has_dat, false) AS has_dat, coalesce(fl.has_atr, false) AS has_atr,
        coalesce(fl.has_qrs, false) AS has_qrs, h.base_date, h.base_time,
        regexp_extract(coalesce(h.channel_lines[1], ''), '^[^ \t]+[ \t]+([0-9]+)', 1) AS fmt
    FROM head h LEFT JOIN flags fl USING (record)
),
meta AS (
    SELECT CASE WHEN data_id IS NOT NULL THEN printf('%03d', data_id) END AS record, subject_id,
        CASE WHEN lower(trim(CAST(annotated AS VARCHAR), ' ' || chr(9) || chr(13) || chr(10))) IN ('1', 'true') THEN 1 ELSE 0 END AS annotated
    FROM subject_meta
),
kept AS (
    SELECT idx.*, meta.subject_id
    FROM idx JOIN meta USING (record)
    WHERE idx.has_atr AND meta.annotated = 1
),
subjects AS (
    SELECT subject_id,
        row_number() OVER (ORDER BY md5('42:' || subject_id), subject_id) AS pos,
        count(*) OVER () AS n
    FROM (SELECT DISTINCT subject_id FROM kept WHERE subject_id IS NOT NULL)
),
split_map AS (
    SELECT subject_id,
        CASE WHEN pos <= round_even(CAST(0.70 AS DOUBLE) * n, 0) THEN 'train'
             WHEN pos <= round_even(CAST(0.70 AS DOUBLE) * n, 0) + round_even(CAST(0.15 AS DOUBLE) * n, 0) THEN 'val'
             ELSE 'test' END AS split
    FROM subjects
),
splits AS (
    SELECT kept.record, kept.subject_id, split_map.split, kept.has_atr, kept.fs, kept.n_sig, kept.sig_len, kept.duration_sec
    FROM kept LEFT JOIN split_map USING (subject_id)
),
markers AS (
    SELECT record, ann_idx, sample, substr(note, 2) AS label
    FROM (
        SELECT DISTINCT record, ann_idx, sample, trim(coalesce(aux_note, ''), ' ' || chr(9) || chr(13) || chr(10)) AS note FROM annotations
    )
    WHERE starts_with(note, '(')
),
bounded AS (
    SELECT s.record, s.subject_id, s.split, s.fs, s.sig_len, m.sample AS start_sample,
        coalesce(lead(m.sample) OVER (PARTITION BY m.record ORDER BY m.sample, m.ann_idx), s.sig_len) AS end_sample,
        m.label
    FROM markers m JOIN (
        SELECT record, max(subject_id) AS subject_id, arg_max(split, subject_id) AS split, any_value(fs) AS fs, any_value(sig_len) AS sig_len
        FROM splits GROUP BY record
    ) s USING (record)
),
segments AS (
    SELECT record, subject_id, split, fs, sig_len, start_sample, end_sample,
        CASE WHEN fs > 0 THEN start_sample / fs END AS start_sec,
        CASE WHEN fs > 0 THEN end_sample / fs END AS end_sec,
        CASE WHEN fs > 0 THEN (end_sample - start_sample) / fs END AS duration_sec,
        label
    FROM bounded WHERE end_sample > start_sample
)
SELECT * FROM segments
