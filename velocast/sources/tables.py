"""Stored tables: read the given Parquet tables, and write so that a repeated run adds nothing twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from velocast.sources import fs


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`; selecting columns here keeps the scan pruned."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def not_stored(rows: DataFrame, location: str, key: str) -> DataFrame:
    """The rows whose key a stored table doesn't hold yet: all that a repeated run has left to do."""
    if not fs.has_data_files(rows.sparkSession, location):
        return rows
    held = rows.sparkSession.read.parquet(location).select(key).distinct()
    return rows.join(held, key, "left_anti")


def write_table_partition(df: DataFrame, table: str, partition_col: str = "batch_id") -> None:
    """Like `write_batch_partition`, for a catalog table, which the first write creates."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        empty = df.limit(0).write.option("partitionOverwriteMode", "dynamic")
        empty.partitionBy(partition_col).saveAsTable(table)
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def write_batch_partition(
    df: DataFrame, location: str, partition_col: str | Sequence[str] = "batch_id", fmt: str = "parquet"
) -> None:
    """Write a frame so that it replaces only the partitions it holds.

    A retried micro-batch or commit rewrites exactly its own partition and
    leaves every other one untouched, which makes the write idempotent.
    """
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col if isinstance(partition_col, str) else list(partition_col))
        .save(location)
    )
