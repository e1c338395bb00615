"""Scalar column expressions.

All of them are built from Spark's own functions so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) plus the four ASCII
# separator controls that Python's str.strip() also removes.
_UNICODE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The white space that a record list or label note is trimmed of.
_BLANKS = r"[ \t\r\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes blanks)."""
    return F.regexp_replace(_col(c), f"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$", "")


def strip_blank(c) -> Column:
    """Remove leading and trailing blanks, tabs, CR and LF."""
    return F.regexp_replace(_col(c), f"^{_BLANKS}+|{_BLANKS}+$", "")


def marker_label(note, strip: Callable[[Column], Column] = strip_unicode_space) -> Column:
    """Rhythm label of an annotation note, or null when it is not a marker.

    A null note counts as empty.  After stripping white space, a note that
    starts with an ASCII ``(`` is a rhythm-change marker and its label is the
    rest of the text: ``"\\t(N\\n"`` -> ``N``, ``"("`` -> ``""``,
    ``"(N)"`` -> ``N)``, ``"N"`` -> null.  A full-width bracket is no marker.
    """
    s = strip(F.coalesce(_col(note), F.lit("")))
    return F.when(s.startswith("("), F.substring(s, 2, 1 << 30))


def record_key(data_id) -> Column:
    """Record name of an integer data ID: at least three digits (7 -> 007, 1234 -> 1234)."""
    c = _col(data_id)
    return F.when(c.isNotNull(), F.format_string("%03d", c))


def flag_value(text) -> Column:
    """Annotated flag as typed in the metadata sheet: 1, 0 or null.

    The text is trimmed of white space; ``1``/``true`` (any case) give 1 and
    ``0``/``false`` give 0.
    """
    s = F.lower(strip_unicode_space(_col(text)))
    return (
        F.when(s.isin("1", "true"), F.lit(1))
        .when(s.isin("0", "false"), F.lit(0))
        .cast("tinyint")
    )


def samples_to_seconds(sample, fs) -> Column:
    """``sample / fs``; null unless the rate is positive."""
    return F.when(_col(fs) > 0, _col(sample) / _col(fs))


def seconds_to_samples(sec, fs) -> Column:
    """``round(sec * fs)`` with halves to even, as a long."""
    return F.bround(_col(sec) * _col(fs), 0).cast("long")


def encode_label(label, classes: Sequence[str]) -> Column:
    """Zero-based position of ``label`` in ``classes``; -1 when absent."""
    arr = F.array(*[F.lit(c) for c in classes])
    return (F.array_position(arr, _col(label)) - 1).cast("long")


def argmax_first(values) -> Column:
    """Zero-based position of the largest element, the first on ties.

    NaN counts as larger than any number; a null or empty array gives null.
    """
    z = _col(values)
    return (F.array_position(z, F.array_max(z)) - 1).cast("long")


def transpose_matrix(x) -> Column:
    """Swap the two axes of an array of arrays: (C, T) <-> (T, C)."""
    m = _col(x)
    return F.transform(
        F.element_at(m, 1), lambda _v, t: F.transform(m, lambda row: F.get(row, t))
    )


def _int_text(c: Column) -> Column:
    return c.cast("long").cast("string")


def shortest_decimal(c) -> Column:
    """A double as plain decimal text with the fewest digits that read back the same.

    Spark writes small values in E-notation (``5.0E-4``); those are rewritten
    as plain decimals (``0.0005``).
    """
    s = _col(c).cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(_col(c).cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ""
    )
    return F.when(F.instr(s, "E") > 0, plain).otherwise(s)


def dataset_tag_expr(win_sec, stride_sec, channels, n_classes, fmt) -> Column:
    """``win{int(win)}s_stride{int(stride)}s_{channels}_{K}c_{fmt}``."""
    return F.concat(
        F.lit("win"), _int_text(_col(win_sec)), F.lit("s_stride"), _int_text(_col(stride_sec)),
        F.lit("s_"), _col(channels), F.lit("_"), _col(n_classes).cast("string"), F.lit("c_"),
        _col(fmt),
    )


def run_name_expr(model, tag, batch_size, lr, shuffle, seed) -> Column:
    """``{model}_{tag}_bs{b}_lr{lr}_shuffle{0|1}_seed{seed}``."""
    return F.concat(
        _col(model), F.lit("_"), _col(tag), F.lit("_bs"), _col(batch_size).cast("string"),
        F.lit("_lr"), shortest_decimal(lr), F.lit("_shuffle"),
        F.when(_col(shuffle), F.lit("1")).otherwise(F.lit("0")),
        F.lit("_seed"), _col(seed).cast("string"),
    )
