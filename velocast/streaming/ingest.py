"""Streaming ingest of the topic into the bikes table and its child tables.

Each micro-batch is decoded once, persisted, and written to five tables:
`bikes`, `theft_records`, `images`, `components` and `rejects`. Every row of
one micro-batch carries the same `batch_id` and `loaded_at`.

Restart safety:

* the query requires a checkpoint, so a restart resumes after the last
  committed micro-batch instead of reading the topic again;
* each table is partitioned by `batch_id` and written with dynamic partition
  overwrite, so a retried micro-batch replaces exactly its own earlier partial
  output and never duplicates rows;
* a new (empty) checkpoint refuses an output location that already holds
  data, since its batch ids would start again at 0 and overwrite it.

The same query run with `availableNow` catches up with all records present at start
and stops. `backfill_batch` writes the same tables from a whole topic as one batch job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocast.functions.json import payload_text, record_reason
from velocast.operators.children import extract_components, extract_images, extract_theft_records
from velocast.operators.decode import bikes_of, decode_feed, rejects_of, stamp_batch
from velocast.schemas import TOPIC_RECORD
from velocast.sources import fs
from velocast.sources.tables import write_batch_partition, write_table_partition
from velocast.sources.topic import topic_stream

TABLES: tuple[str, ...] = ("bikes", "theft_records", "images", "components", "rejects")
# Optional further table: what each micro-batch read from each topic partition.
FIGURES = "batch_figures"
BIKES_CARRY: tuple[str, ...] = ("partition", "offset", "ts")

# Names of the tables in a catalog database, where they differ.
CATALOG_NAMES = {"theft_records": "stolenRecord"}

OnWritten = Callable[[str, int], None]


def decoded_records(records: DataFrame) -> DataFrame:
    """Decoded topic records; raw values are kept only for rejected ones."""
    decoded = decode_feed(records, carry=BIKES_CARRY)
    return decoded.withColumn("value", F.when(~F.col("valid"), F.col("value")))


def tables_of(decoded: DataFrame) -> dict[str, DataFrame]:
    """The tables of decoded records, by name."""
    valid = decoded.where("valid")
    return {
        "bikes": bikes_of(decoded, carry=BIKES_CARRY),
        "theft_records": extract_theft_records(valid),
        "images": extract_images(valid),
        "components": extract_components(valid),
        "rejects": rejects_of(decoded, carry=BIKES_CARRY),
        FIGURES: batch_figures(decoded),
    }


def batch_figures(decoded: DataFrame) -> DataFrame:
    """Offsets read from each topic partition, with the numbers of valid and of rejected records by reason."""
    reason = F.when(~F.col("valid"), record_reason(F.col("value"), payload_text("value")))
    return decoded.select("partition", "offset", "valid", reason.alias("reason")).groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("valid").alias("valid"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "no_entity").alias("no_entity"),
    )


def catalog_table(database: str, name: str) -> str:
    return f"{database}.{CATALOG_NAMES.get(name, name)}"


def write_micro_batch(
    batch: DataFrame,
    batch_id: int,
    out_dir: str | None,
    tables: Sequence[str] = TABLES,
    on_written: OnWritten | None = None,
    database: str | None = None,
) -> None:
    """Write one micro-batch to every table, in order, with one load time.

    The tables are folders of `out_dir`, or catalog tables if a `database` is given.
    """
    loaded_at = datetime.now(timezone.utc)
    decoded = decoded_records(batch)
    if len(tables) > 1:
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    frames = tables_of(decoded)
    try:
        for name in tables:
            rows = stamp_batch(frames[name], batch_id, loaded_at)
            if database:
                write_table_partition(rows, catalog_table(database, name))
            else:
                write_batch_partition(rows, f"{out_dir}/{name}")
            if on_written is not None:
                on_written(name, batch_id)
    finally:
        decoded.unpersist()


def checkpoint_is_new(spark: SparkSession, checkpoint: str) -> bool:
    """True until a first micro-batch has been planned; its offsets are logged before it runs."""
    return not fs.has_data_files(spark, f"{checkpoint}/offsets")


def guard_output(
    spark: SparkSession, out_dir: str | None, checkpoint: str, tables: Sequence[str], database: str | None = None
) -> None:
    """Refuse to start a new checkpoint on an output that already holds data."""
    if checkpoint_is_new(spark, checkpoint):
        if database:
            taken = [t for t in tables if spark.catalog.tableExists(catalog_table(database, t))]
        else:
            taken = [t for t in tables if fs.has_data_files(spark, f"{out_dir}/{t}")]
        if taken:
            raise ValueError(
                f"output {database or out_dir} already holds {', '.join(taken)} but checkpoint {checkpoint} is new; "
                "use the checkpoint that wrote it or a new output location"
            )


def start_ingest(
    records: DataFrame,
    out_dir: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    tables: Sequence[str] = TABLES,
    on_written: OnWritten | None = None,
    query_name: str | None = None,
    database: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a streaming frame of topic records.

    The tables go to folders of `out_dir`, or to the catalog tables `bikes`, `stolenRecord`,
    `images`, `components` and `rejects` of an existing `database`.

    `trigger` takes DataStreamWriter.trigger keywords; the default processes
    a micro-batch every 10 seconds.
    """
    if not checkpoint:
        raise ValueError("the ingest needs a checkpoint location")
    spark = records.sparkSession
    guard_output(spark, out_dir, checkpoint, tables, database)
    writer = (
        records.writeStream.foreachBatch(
            lambda df, bid: write_micro_batch(df, bid, out_dir, tables, on_written, database)
        )
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def catch_up(
    spark: SparkSession,
    topic_location: str,
    out_dir: str,
    checkpoint: str,
    fmt: str = "parquet",
    tables: Sequence[str] = TABLES,
    on_written: OnWritten | None = None,
    **source_options,
) -> None:
    """Stream every record present at start into the tables, then stop.

    Source options such as `maxFilesPerTrigger` or `maxOffsetsPerTrigger` set the size of a micro-batch.
    """
    records = topic_stream(spark, topic_location, fmt=fmt, **source_options)
    q = start_ingest(records, out_dir, checkpoint, {"availableNow": True}, tables, on_written)
    q.awaitTermination()


def backfill_batch(records: DataFrame, out_dir: str, tables: Sequence[str] = TABLES) -> None:
    """Write the tables from a whole topic in one batch job.

    The decoded records are stored once beside the tables, in the same shared storage, and every
    table is written from there. The output must not hold any of the tables yet.
    """
    spark = records.sparkSession
    taken = [t for t in tables if fs.has_data_files(spark, f"{out_dir}/{t}")]
    if taken:
        raise ValueError(f"output {out_dir} already holds {', '.join(taken)}")
    loaded_at = datetime.now(timezone.utc)
    decoded_records(records).write.parquet(f"{out_dir}/decoded")
    frames = tables_of(spark.read.parquet(f"{out_dir}/decoded"))
    for name in tables:
        write_batch_partition(stamp_batch(frames[name], 0, loaded_at), f"{out_dir}/{name}")


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A stored ingest table with `batch_id` typed as bigint."""
    df = spark.read.parquet(f"{out_dir}/{table}")
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))


def table_schema(spark: SparkSession, table: str):
    """Schema of a stored ingest table, derived from the operators themselves."""
    empty = spark.createDataFrame([], TOPIC_RECORD)
    return stamp_batch(tables_of(decoded_records(empty))[table], 0, datetime.now(timezone.utc)).schema


def read_table_or_empty(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Like `read_ingested`, but a table that never received a row reads as empty."""
    if fs.has_data_files(spark, f"{out_dir}/{table}"):
        return read_ingested(spark, out_dir, table)
    return spark.createDataFrame([], table_schema(spark, table))
