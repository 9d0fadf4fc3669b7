"""Streaming jobs over the topic: running counts, theft alerts, current-bike upserts,
removal of repeated messages and hourly arrival windows.

Current bikes are merged into a table with one row per bike. Every other job keeps its state in a checkpoint and writes each micro-batch with
`write_changelog`: the rows a micro-batch emits go to that batch's own
partition, which a retried micro-batch replaces. Readers of a keyed result
take, per key, the row of the newest micro-batch (`read_current`), since a
streaming aggregation in update mode re-emits a key whenever its value
changes. Nothing is ever overwritten outside a batch's own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocast.operators.decode import valid_bikes
from velocast.operators.merged import merge_batch
from velocast.operators.state import latest_order
from velocast.sources import fs
from velocast.sources.tables import write_batch_partition
from velocast.streaming.ingest import checkpoint_is_new

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def write_changelog(location: str):
    """A foreachBatch function writing each micro-batch into its own `batch_id` partition."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), location)

    return write


def read_changelog(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """Every row a changelog sink has written, with its batch_id."""
    if not fs.has_data_files(spark, location):
        if schema is None:
            raise FileNotFoundError(location)
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.parquet(location).withColumn("batch_id", F.col("batch_id").cast("long"))


def read_current(spark: SparkSession, location: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """Per key, the row emitted by the newest micro-batch (null keys form one group)."""
    log = read_changelog(spark, location, schema)
    payload = [c for c in log.columns if c not in (*keys, "batch_id")]
    cur = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("_s"))
    return cur.select(*keys, *[F.col("_s").getField(c).alias(c) for c in payload])


def _start(
    df: DataFrame,
    location: str,
    checkpoint: str,
    mode: str,
    trigger: dict | None,
    name: str | None,
    write: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    if not checkpoint:
        raise ValueError("a streaming job needs a checkpoint location")
    spark = df.sparkSession
    if checkpoint_is_new(spark, checkpoint) and fs.has_data_files(spark, location):
        raise ValueError(f"output {location} already holds data but checkpoint {checkpoint} is new")
    w = (
        df.writeStream.foreachBatch(write or write_changelog(location))
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        w = w.queryName(name)
    return w.start()


def start_running_counts(
    records: DataFrame, dim: str, location: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Running message counts per value of a bike field, updated every micro-batch."""
    counts = valid_bikes(records, keep=[dim], carry=()).groupBy(dim).agg(F.count(F.lit(1)).alias("records"))
    return _start(counts, location, checkpoint, "update", trigger, name)


def start_theft_alerts(
    records: DataFrame, location: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Emit each bike once, the first time a message reports it stolen.

    The set of alerted ids is streaming deduplication state; it grows with the
    number of distinct stolen bikes, not with the number of messages.
    """
    stolen = valid_bikes(records, keep=["stolen"], carry=("partition", "offset")).where(F.col("stolen"))
    alerts = stolen.select("id", "partition", "offset").dropDuplicates(["id"])
    return _start(alerts, location, checkpoint, "append", trigger, name)


CURRENT_FIELDS = [
    "registration_updated_at", "date_stolen", "stolen", "status", "type_of_cycle",
    "year", "serial", "manufacturer_name", "frame_model",
]


def start_current_bikes(
    records: DataFrame, location: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the current-bikes table, which `operators.merged.read_merged` reads.

    The table has one row per id, from the record that `latest_order` puts first. A retried
    micro-batch changes nothing.
    """
    rows = valid_bikes(records, keep=CURRENT_FIELDS, carry=("partition", "offset", "ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, location, "id", latest_order())

    return _start(rows, location, checkpoint, "append", trigger, name, write)


def start_dedup_within_watermark(
    records: DataFrame,
    location: str,
    checkpoint: str,
    delay: str = "3 days",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Drop repeated messages keyed on (id, registration_updated_at) within a watermark on record time.

    The watermark bounds the state: a key is forgotten once record time has
    moved `delay` past it, so a copy arriving later than that is kept again.
    """
    b = valid_bikes(records, keep=["registration_updated_at"], carry=("partition", "offset", "ts"))
    deduped = b.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["id", "registration_updated_at"])
    return _start(deduped, location, checkpoint, "append", trigger, name)


def start_hourly_arrivals(
    records: DataFrame,
    location: str,
    checkpoint: str,
    delay: str = "3 days",
    window: str = "1 hour",
    trigger: dict | None = None,
    name: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Hourly windows of record arrivals by record time.

    In `append` mode each window is emitted once, when the watermark (the newest record time
    minus `delay`) passes its end. In `update` mode a window is emitted whenever its count
    changes, so the last windows are there too when the input ends; `read_current` gives the
    newest count of each. Records older than the watermark are dropped.
    """
    counts = (
        records.select("ts")
        .withWatermark("ts", delay)
        .groupBy(F.window("ts", window))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records")
    )
    return _start(counts, location, checkpoint, mode, trigger, name)


def start_json_folder(
    rows: DataFrame, location: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Append the rows of a streamed JSON folder; the file source's log skips files already read."""
    return _start(rows, location, checkpoint, "append", trigger, name)
