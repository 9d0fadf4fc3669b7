"""A stored table with one row per key, into which batches are merged.

The table is split into buckets by a hash of the key. A merge rewrites only the buckets that
its keys fall into, in a folder of the batch's own, and notes them in `merges` when they are written. Readers take each
bucket from the newest batch noted for it, so they never see half a merge. A batch that is merged
again starts from the same earlier buckets and replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.sources import fs
from velocast.sources.tables import write_batch_partition


def _winners(rows: DataFrame, key: str, order: Column) -> DataFrame:
    rest = F.struct(*[c for c in rows.columns if c != key])
    return rows.groupBy(key).agg(F.max_by(rest, order).alias("_s")).select(key, "_s.*")


def merge_batch(rows: DataFrame, batch_id: int, location: str, key: str, order: Column, buckets: int = 32) -> None:
    """Insert the keys of `rows` that are new, and replace a stored row where `order` puts the new one first.

    `order` may use any column of `rows`, all of which are stored. Batches must come with rising ids.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    # Read twice below, and small: one row per key of the batch.
    new = _winners(rows, key, order).persist()
    try:
        touched = new.select(bucket).distinct()
        stored = read_merged(spark, location, before=batch_id, touched=touched)
        merged = _winners(stored.unionByName(new), key, order) if stored else new
        # All rows of a bucket in one file; a bucket's share of the table is bounded by the number of buckets.
        placed = merged.select("*", bucket, F.lit(batch_id).cast("long").alias("batch_id")).repartition("bucket")
        write_batch_partition(placed, f"{location}/rows", ["batch_id", "bucket"])
        write_batch_partition(touched.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{location}/merges")
    finally:
        new.unpersist()


def read_merged(
    spark: SparkSession, location: str, before: int | None = None, touched: DataFrame | None = None
) -> DataFrame | None:
    """The table, or None if nothing is stored; as it was before a batch, and only some buckets, if these are given."""
    if not fs.has_data_files(spark, f"{location}/merges"):
        return None
    merges = spark.read.parquet(f"{location}/merges")
    if before is not None:
        merges = merges.where(F.col("batch_id") < before)
    newest = merges.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    if touched is not None:
        newest = newest.join(touched, "bucket", "left_semi")
    # One row per bucket, which Spark also uses to open only these folders.
    return spark.read.parquet(f"{location}/rows").join(F.broadcast(newest), ["bucket", "batch_id"]).drop("bucket", "batch_id")
