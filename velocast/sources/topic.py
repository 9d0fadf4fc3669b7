"""Topic records as batch or streaming DataFrames.

With `fmt="kafka"` the frames come from Spark's Kafka source (the connector
package must be on the classpath); options such as `kafka.bootstrap.servers`,
`subscribe`, `startingOffsets` and `maxOffsetsPerTrigger` pass straight through.
With a file format (Parquet by default) the frames read an export of the topic
with the same columns: partition, offset, ts, key, value and topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.schemas import TOPIC_HEADERS, TOPIC_RECORD
from velocast.sources import fs

_LOW_BITS = (1 << 33) - 1


def kafka_records(frame: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source with the columns of a topic record."""
    return frame.select("partition", "offset", F.col("timestamp").alias("ts"), "key", "value", "topic")


def topic_stream(spark: SparkSession, location: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Subscribe to the topic from its earliest record as a streaming DataFrame.

    A file export may be a folder of files or one file. The file stream source
    lists folders only, so a single file is addressed through a one-file glob
    relative to its folder.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return kafka_records(reader.options(**options).load())
    location = location.rstrip("/")
    if fs.is_file(spark, location):
        parent, name = location.rsplit("/", 1)
        options.setdefault("basePath", parent)
        location = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.schema(TOPIC_RECORD).options(**options).load(location)


def topic_batch(spark: SparkSession, location: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """The whole topic as one batch DataFrame."""
    reader = spark.read.format(fmt)
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("endingOffsets", "latest")
        return kafka_records(reader.options(**options).load())
    return reader.schema(TOPIC_RECORD).options(**options).load(location)


def publish(df: DataFrame, location: str | None = None, fmt: str = "json", **options) -> None:
    """Publish the `value` column as topic messages without a key; a `request_id` column travels as a header.

    `fmt="kafka"` sends to a topic (options carry broker and topic). A file format
    appends topic records to a folder that `topic_batch` and `topic_stream` read: each task writes a
    partition of the topic, whose offsets go on from those that are there. A sink that cannot be written
    raises, so the job fails instead of reporting success.
    """
    out = df.select(F.col("value").cast("binary").alias("value"))
    if "request_id" in df.columns:
        request = F.struct(F.lit("request_id").alias("key"), F.col("request_id").cast("string").cast("binary").alias("value"))
        out = df.select(F.col("value").cast("binary").alias("value"), F.array(request).alias("headers"))
    if fmt == "kafka":
        out.write.format("kafka").options(**options).save()
        return
    placed = out.withColumn("_at", F.monotonically_increasing_id()).select(
        F.shiftright("_at", 33).cast("int").alias("partition"),
        F.col("_at").bitwiseAND(_LOW_BITS).alias("offset"),
        F.current_timestamp().alias("ts"),
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(location.rstrip("/").rsplit("/", 1)[1]).alias("topic"),
        *[c for c in out.columns if c != "value"],
    )
    if fs.has_data_files(df.sparkSession, location):
        ends = topic_batch(df.sparkSession, location, fmt).groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
        # One row per partition of the topic.
        placed = placed.join(F.broadcast(ends), "partition", "left")
        placed = placed.withColumn("offset", F.col("offset") + F.coalesce("_next", F.lit(0))).drop("_next")
    placed.write.format(fmt).mode("append").options(**options).save(location)


def published_requests(spark: SparkSession, location: str | None = None, fmt: str = "json", **options) -> DataFrame:
    """(request_id, partition, offset, value) of the topic's messages that name their request; options as for `publish`."""
    if fmt == "kafka":
        source = {k: v for k, v in options.items() if k != "topic"} | {"subscribe": options["topic"], "includeHeaders": "true"}
        held = spark.read.format("kafka").options(**source).load()
    elif fs.has_data_files(spark, location):
        held = spark.read.format(fmt).schema(TOPIC_HEADERS).load(location)
    else:
        held = spark.createDataFrame([], TOPIC_HEADERS)
    request = F.get(F.filter("headers", lambda h: h["key"] == "request_id"), F.lit(0))["value"]
    held = held.select(request.cast("string").cast("long").alias("request_id"), "partition", "offset", F.col("value").cast("string").alias("value"))
    return held.where("request_id IS NOT NULL")


def publish_once(
    df: DataFrame, location: str | None = None, fmt: str = "json", sends: int = 1, on_sent: Callable[[int], None] | None = None, **options
) -> None:
    """Publish the messages of `df` (request_id, value) that the topic doesn't hold yet.

    The topic itself is the record of what was published, so a run that failed at any point can
    be repeated. Messages go out in `sends` writes; `on_sent` is called with the number of each after it.
    """
    for k in range(sends):
        part = df.where(F.pmod(F.xxhash64("request_id"), F.lit(sends)) == k) if sends > 1 else df
        held = published_requests(df.sparkSession, location, fmt, **options).select("request_id").distinct()
        publish(part.join(held, "request_id", "left_anti"), location, fmt, **options)
        if on_sent:
            on_sent(k)
