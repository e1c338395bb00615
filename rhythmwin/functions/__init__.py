"""Column expressions used across the pipeline (all JVM-side, no Python UDFs)."""

from rhythmwin.functions.scalars import (
    argmax_first,
    dataset_tag_expr,
    encode_label,
    flag_value,
    marker_label,
    record_key,
    run_name_expr,
    samples_to_seconds,
    seconds_to_samples,
    strip_blank,
    strip_unicode_space,
    transpose_matrix,
)

__all__ = [
    "argmax_first",
    "dataset_tag_expr",
    "encode_label",
    "flag_value",
    "marker_label",
    "record_key",
    "run_name_expr",
    "samples_to_seconds",
    "seconds_to_samples",
    "strip_blank",
    "strip_unicode_space",
    "transpose_matrix",
]
