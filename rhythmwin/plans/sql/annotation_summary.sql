-- Indexed records with (1) and without (0) a non-empty annotation file.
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
)
SELECT CAST(has_atr AS INTEGER) AS annotated, count(*) AS records FROM idx GROUP BY 1
