"""Parameters stored beside a dataset, so a rerun with other settings cannot
silently mix windows of two configurations in one folder."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from rhythmwin.session import path_exists


class ParameterMismatchError(RuntimeError):
    """Existing output was written with other parameters."""


def read_params(spark: SparkSession, path: str) -> dict | None:
    if not path_exists(spark, path + "/_SUCCESS"):
        return None
    rows = spark.read.text(path).collect()
    return json.loads(rows[0]["value"]) if rows else None


def write_params(spark: SparkSession, path: str, params: dict) -> None:
    text = json.dumps(params, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def check_params(spark: SparkSession, path: str, params: dict, overwrite: bool) -> None:
    """Raise when stored parameters differ from ``params`` and ``overwrite`` is off."""
    stored = read_params(spark, path)
    wanted = json.loads(json.dumps(params, sort_keys=True))
    if stored is not None and stored != wanted and not overwrite:
        raise ParameterMismatchError(
            f"output at {path} was written with {stored}; refusing {wanted} without overwrite"
        )
