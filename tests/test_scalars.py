from pyspark.sql import functions as F

from rhythmwin.functions.scalars import (
    argmax_first,
    encode_label,
    flag_value,
    marker_label,
    record_key,
    seconds_to_samples,
    transpose_matrix,
)


def test_marker_label_rules(spark):
    notes = ["(N", "\t(AFIB\r\n", " (afl ", "(", "(N)", "N", "", None, "（AT", "  "]
    df = spark.createDataFrame([(n,) for n in notes], "note string")
    got = [r[0] for r in df.select(marker_label("note")).collect()]
    assert got == ["N", "AFIB", "afl", "", "N)", None, None, None, None, None]


def test_record_key_pads_without_cutting(spark):
    df = spark.createDataFrame([(7,), (42,), (1234,), (None,)], "id bigint")
    assert [r[0] for r in df.select(record_key("id")).collect()] == ["007", "042", "1234", None]


def test_flag_value(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "0", "True", "False", " 1 ", "yes", None]], "v string")
    assert [r[0] for r in df.select(flag_value("v")).collect()] == [1, 0, 1, 0, 1, None, None]


def test_seconds_to_samples_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.5, 1.0), (1.5, 1.0), (2.5, 1.0), (30.0, 250.0)], "s double, fs double")
    assert [r[0] for r in df.select(seconds_to_samples("s", "fs")).collect()] == [0, 2, 2, 7500]


def test_encode_label_and_argmax(spark):
    df = spark.createDataFrame(
        [("AFL", [0.1, 0.9, 0.9]), ("X", [2.0, 1.0, 0.0]), ("N", [])], "label string, z array<double>"
    )
    rows = df.select(encode_label("label", ("N", "AFIB", "AFL", "AT")), argmax_first("z")).collect()
    assert [tuple(r) for r in rows] == [(2, 1), (-1, 0), (0, None)]


def test_transpose_matrix(spark):
    df = spark.createDataFrame([([[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]],)], "x array<array<double>>")
    assert df.select(transpose_matrix("x")).first()[0] == [[1.0, 4.0], [2.0, 5.0], [3.0, 6.0]]
    assert df.select(transpose_matrix(transpose_matrix("x"))).first()[0] == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]
