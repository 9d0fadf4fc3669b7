"""Compaction of a table that micro-batches have written in many small files.

The table's own folders, one per `batch_id`, stay as they are. A compaction writes all rows once more,
sorted and in few files, and then notes in `log` up to which batch they reach. Readers take the newest
noted copy and the batches after it, so they see the old files or the new ones, never a mix.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.sequence import with_sequence
from velocast.sources import fs


def read_compacted(spark: SparkSession, batches: str, location: str) -> DataFrame:
    """All rows of the table in `batches`, as far as possible from its compacted copy in `location`."""
    rows = spark.read.parquet(batches).withColumn("batch_id", F.col("batch_id").cast("long"))
    if not fs.has_data_files(spark, f"{location}/log"):
        return rows
    newest = spark.read.parquet(f"{location}/log").orderBy(F.desc("compacted_at")).first()
    copy = spark.read.parquet(f"{location}/{newest['folder']}")
    return copy.unionByName(rows.where(F.col("batch_id") > newest["batch_id"]))


def compact(
    spark: SparkSession, batches: str, location: str, key: str, order: Sequence[str] = (), rows_per_file: int = 100_000
) -> None:
    """Write the table sorted by `key`, then `order`, in files of `rows_per_file` rows; only the last may hold fewer.

    Each file then holds a range of keys, and a lookup of one key skips the others by their statistics and
    Bloom filters. Batches must come with rising ids. An empty table is left as it is.
    """
    rows = read_compacted(spark, batches, location)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max("batch_id").alias("batch_id")).first()
    if not size["rows"]:
        return
    numbered = with_sequence(rows.where(F.col("batch_id") <= size["batch_id"]), [key, *order], "_n")
    placed = numbered.withColumn("_file", F.floor(F.col("_n") / rows_per_file))
    # Every file but the last is full, so that a task with several of them starts a new one exactly where it should.
    tasks = -(-size["rows"] // rows_per_file)
    folder = f"copy-{uuid.uuid4().hex[:12]}"
    (
        placed.repartition(tasks, "_file")
        .sortWithinPartitions("_n")
        .drop("_n", "_file")
        .write.option("maxRecordsPerFile", rows_per_file)
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .parquet(f"{location}/{folder}")
    )
    entry = [(size["batch_id"], folder, datetime.now(timezone.utc))]
    log = spark.createDataFrame(entry, "batch_id long, folder string, compacted_at timestamp")
    log.coalesce(1).write.mode("append").parquet(f"{location}/log")
