"""Inputs shared by the named jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from velocast.operators.decode import valid_bikes
from velocast.sources import fs
from velocast.sources.tables import read_table

FEED_COLUMNS = ["partition", "offset", "ts", "value"]


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records, pruned to the columns decoding needs."""
    return read_table(spark, base_dir, "bike_feed", FEED_COLUMNS)


def feed_location(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/bike_feed.parquet"


def bikes(spark: SparkSession, base_dir: str, keep: Sequence[str]) -> DataFrame:
    """Valid bike messages with partition, offset, ts and the `keep` fields."""
    return valid_bikes(feed(spark, base_dir), keep=keep)


_BUILT: dict[tuple, str] = {}


def built_once(spark: SparkSession, kind: str, base_dir: str, inputs: Sequence[str], build: Callable[[], str]) -> str:
    """The location of a table this application already built from unchanged inputs, or a new build.

    Several jobs read the same stored table (the ingested tables, the
    versioned bikes table). Within one application the first job writes it and
    later ones read it, as long as the input files are unchanged.
    """
    key = (
        spark.sparkContext.applicationId,
        kind,
        base_dir.rstrip("/"),
        tuple(fs.signature(spark, f"{base_dir.rstrip('/')}/{t}.parquet") for t in inputs),
    )
    loc = _BUILT.get(key)
    if loc is None or not fs.exists(spark, loc):
        loc = build()
        _BUILT[key] = loc
    return loc


def forget_built_tables() -> None:
    """Make the next job build its stored tables anew (for timing each job on its own)."""
    _BUILT.clear()
