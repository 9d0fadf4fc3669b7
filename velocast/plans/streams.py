"""Streaming jobs run over the whole topic: each starts from the first record with a fresh
checkpoint, processes everything present at start (`availableNow`), and returns the
stored result. Run continuously, the same jobs take a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.merged import read_merged
from velocast.plans.common import bikes, feed_location
from velocast.session import scratch_dir
from velocast.sources.topic import topic_stream
from velocast.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}


def _run(spark: SparkSession, base_dir: str, purpose: str, start, **source_options) -> str:
    root = scratch_dir(spark, purpose)
    records = topic_stream(spark, feed_location(base_dir), **source_options)
    q = start(records, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return f"{root}/out"


def stream_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running message counts per cycle type over the topic stream."""
    out = _run(spark, base_dir, "counts-type", lambda r, o, c: jobs.start_running_counts(r, "type_of_cycle", o, c, AVAILABLE_NOW))
    return jobs.read_current(spark, out, ["type_of_cycle"], "type_of_cycle string, records bigint").select(
        "type_of_cycle", F.col("records").cast("long")
    )


def stream_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running message counts per model year over the topic stream."""
    out = _run(spark, base_dir, "counts-year", lambda r, o, c: jobs.start_running_counts(r, "year", o, c, AVAILABLE_NOW))
    return jobs.read_current(spark, out, ["year"], "year int, records bigint").select(
        "year", F.col("records").cast("long")
    )


def stream_theft_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per bike, the first time a message reports it stolen."""
    out = _run(spark, base_dir, "alerts", lambda r, o, c: jobs.start_theft_alerts(r, o, c, AVAILABLE_NOW))
    return jobs.read_changelog(spark, out, "id bigint, partition int, offset bigint").select("id", "partition", "offset")


def upsert_current_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-bikes table after merging every micro-batch by id."""
    out = _run(spark, base_dir, "current", lambda r, o, c: jobs.start_current_bikes(r, o, c, AVAILABLE_NOW))
    table = read_merged(spark, out)
    if table is None:  # no valid message
        table = bikes(spark, base_dir, jobs.CURRENT_FIELDS)
    return table.select("id", "partition", "offset", *jobs.CURRENT_FIELDS)


def dedup_within_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages with repeats of (id, registration_updated_at) removed within the watermark."""
    out = _run(spark, base_dir, "dedup", lambda r, o, c: jobs.start_dedup_within_watermark(r, o, c, trigger=AVAILABLE_NOW))
    return jobs.read_changelog(
        spark, out, "partition int, offset bigint, ts timestamp, id bigint, registration_updated_at bigint"
    ).select("id", "registration_updated_at", "partition", "offset", "ts")


def arrivals_per_hour_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly windows of record arrivals, those still open at the end of the input included."""
    out = _run(spark, base_dir, "arrivals", lambda r, o, c: jobs.start_hourly_arrivals(r, o, c, trigger=AVAILABLE_NOW, mode="update"))
    keys = ["window_start", "window_end"]
    return jobs.read_current(spark, out, keys, "window_start timestamp, window_end timestamp, records bigint").select(
        *keys, F.col("records").cast("long")
    )


# DuckDB SQL of the expected rows over the same tables: the final running counts.
_VALID_TYPED = """
WITH f AS (SELECT decode(value) AS s FROM bike_feed WHERE value IS NOT NULL),
v AS (
  SELECT s FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
)
"""

STREAM_COUNTS_BY_TYPE_SQL = _VALID_TYPED + """
SELECT CASE WHEN json_type(s, '$.bike.type_of_cycle') = 'VARCHAR' THEN s->>'$.bike.type_of_cycle' END AS type_of_cycle,
       count(*)::BIGINT AS records
FROM v GROUP BY 1
"""

STREAM_COUNTS_BY_YEAR_SQL = _VALID_TYPED + """
SELECT CASE WHEN json_type(s, '$.bike.year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s->>'$.bike.year' AS INTEGER) END AS year,
       count(*)::BIGINT AS records
FROM v GROUP BY 1
"""
