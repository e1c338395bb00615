"""Record list, raw-folder inventory, header parsing and the subject sheet.

Nothing here reads signal bytes: the record index is built from header text
and the folder listing alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmwin.functions.scalars import flag_value, record_key, strip_blank

# A file directly in raw/ (no sub-folder): stem and extension.
_RAW_FILE = r"^raw/([^/]+)\.([^./]+)$"
_RAW_HEADER = r"^raw/([^/]+)\.hea$"
# Channel line: file format gain[(baseline)][/units] adc_res adc_zero init checksum
# block_size description -- the description is everything after the eighth field.
_DESCRIPTION = r"^[ \t]*(?:[^ \t]+[ \t]+){8}(.*?)[ \t]*$"
_GAIN_FIELD = r"^([^(/]*)(?:\(([^)]*)\))?(?:/(.*))?$"


def scan_record_list(record_lines: DataFrame) -> DataFrame:
    """One row per non-blank line of the record list, trimmed; duplicates kept."""
    return (
        record_lines.select("line_no", strip_blank("line").alias("record"))
        .where(F.col("record") != "")
    )


def listed_records(record_lines: DataFrame) -> DataFrame:
    """Distinct record names of the record list."""
    return scan_record_list(record_lines).select("record").distinct()


def scan_file_inventory(record_files: DataFrame) -> DataFrame:
    """One row per ``raw/<stem>.hea`` with flags for non-empty sibling files.

    A zero-byte file counts as missing; files in sub-folders and siblings
    without a header are ignored.
    """
    files = record_files.select(
        F.regexp_extract("path", _RAW_FILE, 1).alias("record"),
        F.regexp_extract("path", _RAW_FILE, 2).alias("ext"),
        (F.col("size_bytes") > 0).alias("nonempty"),
    ).where(F.col("record") != "")

    def present(ext: str):
        return F.coalesce(F.bool_or((F.col("ext") == ext) & F.col("nonempty")), F.lit(False))

    return (
        files.groupBy("record")
        .agg(
            F.bool_or(F.col("ext") == "hea").alias("has_hea"),
            present("dat").alias("has_dat"),
            present("atr").alias("has_atr"),
            present("qrs").alias("has_qrs"),
        )
        .where("has_hea")
        .drop("has_hea")
    )


def _header_lines(content):
    """Header lines without CR, outer blanks, comments or empty lines."""
    lines = F.transform(F.split(content, "\n"), lambda line: strip_blank(line))
    return F.filter(lines, lambda line: (line != "") & ~line.startswith("#"))


def parse_headers(header_files: DataFrame) -> DataFrame:
    """Parse every header directly in raw/ into record fields and channel specs.

    Columns: record, path, n_sig, fs, sig_len, base_time, base_date,
    channels ARRAY<STRUCT<file, fmt, gain, baseline, adc_zero, initial, checksum, description>>.
    ``gain`` is already defaulted (0 or missing means 200) and ``baseline``
    falls back to ``adc_zero``.
    """
    h = header_files.select(
        F.regexp_extract("path", _RAW_HEADER, 1).alias("record"),
        _header_lines(F.col("content")).alias("lines"),
    ).where(F.col("record") != "")
    first = F.split(F.element_at("lines", 1), r"[ \t]+")

    def field(i: int):
        return F.try_element_at(first, F.lit(i))

    base_time = field(5)
    base_date = field(6)

    def channel(line):
        f = F.split(line, r"[ \t]+")
        gain_field = F.coalesce(F.try_element_at(f, F.lit(3)), F.lit(""))
        gain = F.regexp_extract(gain_field, _GAIN_FIELD, 1).try_cast("double")
        adc_zero = F.coalesce(F.try_element_at(f, F.lit(5)).try_cast("long"), F.lit(0).cast("long"))
        baseline_text = F.regexp_extract(gain_field, _GAIN_FIELD, 2)
        return F.struct(
            F.try_element_at(f, F.lit(1)).alias("file"),
            F.regexp_extract(F.coalesce(F.try_element_at(f, F.lit(2)), F.lit("")), r"^([0-9]+)", 1)
            .try_cast("int")
            .alias("fmt"),
            F.when(gain.isNull() | (gain == 0), F.lit(200.0)).otherwise(gain).alias("gain"),
            F.coalesce(baseline_text.try_cast("long"), adc_zero).alias("baseline"),
            adc_zero.alias("adc_zero"),
            F.try_element_at(f, F.lit(6)).try_cast("long").alias("initial"),
            F.try_element_at(f, F.lit(7)).try_cast("long").alias("checksum"),
            F.regexp_extract(line, _DESCRIPTION, 1).alias("description"),
        )

    n_sig = field(2).try_cast("long")
    channel_lines = F.slice("lines", 2, F.greatest(F.coalesce(n_sig, F.lit(0)), F.lit(0)).cast("int"))
    return h.select(
        "record",
        F.col("record").alias("path"),
        n_sig.alias("n_sig"),
        F.regexp_extract(F.coalesce(field(3), F.lit("")), r"^([0-9.eE+-]+)", 1)
        .try_cast("double")
        .alias("fs"),
        field(4).try_cast("long").alias("sig_len"),
        F.when(base_time.rlike(r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"), base_time).alias(
            "base_time"
        ),
        F.when(
            base_date.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
            F.try_to_date(base_date, "d/M/yyyy"),
        ).alias("base_date"),
        F.transform(channel_lines, channel).alias("channels"),
    )


INDEX_COLUMNS = (
    "record", "path", "fs", "n_sig", "sig_names", "sig_len", "duration_sec",
    "has_dat", "has_atr", "has_qrs", "base_date", "base_time",
)


def record_index(header_files: DataFrame, record_files: DataFrame) -> DataFrame:
    """The record index: one row per header directly in raw/, no signal read."""
    heads = parse_headers(header_files)
    inventory = scan_file_inventory(record_files)
    dur = F.when((F.col("fs") > 0) & (F.col("sig_len") > 0), F.col("sig_len") / F.col("fs"))
    return (
        heads.join(inventory, "record", "left")
        .select(
            "record", "path", "fs", "n_sig",
            F.transform("channels", lambda c: c["description"]).alias("sig_names"),
            "sig_len",
            dur.alias("duration_sec"),
            *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_dat", "has_atr", "has_qrs")],
            "base_date", "base_time",
        )
    )


def scan_subject_metadata(subject_meta: DataFrame) -> DataFrame:
    """Record key, subject and annotated flag per metadata row (repeats kept)."""
    return subject_meta.select(
        F.col("data_id").cast("long").alias("data_id"),
        record_key("data_id").alias("record"),
        F.col("subject_id").cast("string").alias("subject_id"),
        flag_value("annotated").alias("annotated_flag"),
    )
