"""Folders of JSON-lines message files, read with the declared schema.

Lines are read as text and decoded by the same decoder as topic records, so
a line gives exactly the columns its message would give on the topic: the 42
declared bike columns, all null for a line that is not JSON or has no bike
object. Empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.decode import decode_messages


def _decode_lines(lines: DataFrame) -> DataFrame:
    return decode_messages(lines.where(F.col("value") != ""), carry=())


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read: one row per non-empty line, the 42 bike columns."""
    return _decode_lines(spark.read.text(folder))


def json_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Streaming read of the same folder; the file source's log skips files already read."""
    return _decode_lines(spark.readStream.options(**options).text(folder))
