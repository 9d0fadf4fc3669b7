"""Streaming ingest and stateful jobs: equal to batch, restart-safe, retry-safe."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from velocast.operators.decode import decode_feed, rejects_of, valid_bikes
from velocast.operators.merged import merge_batch, read_merged
from velocast.operators.state import latest_order, latest_state
from velocast.plans import streams
from velocast.sources.topic import kafka_records, topic_stream
from velocast.streaming import jobs
from velocast.streaming.ingest import (
    FIGURES,
    TABLES,
    backfill_batch,
    catch_up,
    read_table_or_empty,
    start_ingest,
    write_micro_batch,
)


def stage(spark, data_dir, folder, files=3):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/bike_feed.parquet")
    feed.repartitionByRange(files, "partition", "offset").write.parquet(folder)
    return feed


def test_ingest_equals_batch_decode_and_survives_failure(spark, data_dir, tmp_root):
    feed = stage(spark, data_dir, f"{tmp_root}/topic")
    out, ckpt = f"{tmp_root}/tables", f"{tmp_root}/ckpt"
    seen = {"failed": False}

    def fail_once(table, batch_id):
        if table == "bikes" and batch_id == 1 and not seen["failed"]:
            seen["failed"] = True
            raise RuntimeError("made-up failure between two table writes")

    with pytest.raises(StreamingQueryException):
        catch_up(spark, f"{tmp_root}/topic", out, ckpt, on_written=fail_once, maxFilesPerTrigger=1)
    catch_up(spark, f"{tmp_root}/topic", out, ckpt, maxFilesPerTrigger=1)

    bikes = read_table_or_empty(spark, out, "bikes")
    decoded = decode_feed(feed, carry=("partition", "offset")).persist()
    expect = decoded.where("valid").select("partition", "offset")
    assert bikes.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert bikes.select("partition", "offset").exceptAll(expect).count() == 0
    assert expect.exceptAll(bikes.select("partition", "offset")).count() == 0
    assert bikes.select("batch_id").distinct().count() == 3
    per_batch = bikes.groupBy("batch_id").agg(F.count_distinct("loaded_at").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_batch)
    rejects = read_table_or_empty(spark, out, "rejects").select("partition", "offset", "reason", "raw")
    assert rejects.exceptAll(rejects_of(decoded)).count() == 0 and rejects.count() == rejects_of(decoded).count()
    theft = read_table_or_empty(spark, out, "theft_records")
    assert theft.groupBy("partition", "offset").count().where("count > 1").count() == 0

    # A restart with everything committed adds nothing.
    catch_up(spark, f"{tmp_root}/topic", out, ckpt, maxFilesPerTrigger=1)
    assert read_table_or_empty(spark, out, "bikes").count() == bikes.count()
    decoded.unpersist()


def test_new_checkpoint_refuses_written_output(spark, data_dir, tmp_root):
    stage(spark, data_dir, f"{tmp_root}/topic", files=1)
    catch_up(spark, f"{tmp_root}/topic", f"{tmp_root}/tables", f"{tmp_root}/ckpt")
    with pytest.raises(ValueError):
        catch_up(spark, f"{tmp_root}/topic", f"{tmp_root}/tables", f"{tmp_root}/other-ckpt")
    with pytest.raises(ValueError):
        start_ingest(topic_stream(spark, f"{tmp_root}/topic"), f"{tmp_root}/t2", "")


def test_first_micro_batch_may_fail(spark, data_dir, tmp_root):
    """A made-up failure after the first table of micro-batch 0: the restart writes every row once."""
    feed = stage(spark, data_dir, f"{tmp_root}/topic", files=2)
    failed = []

    def fail_once(table, batch_id):
        if not failed:
            failed.append((table, batch_id))
            raise RuntimeError("made-up failure")

    args = (spark, f"{tmp_root}/topic", f"{tmp_root}/tables", f"{tmp_root}/ckpt")
    with pytest.raises(StreamingQueryException):
        catch_up(*args, on_written=fail_once, maxFilesPerTrigger=1)
    assert failed == [("bikes", 0)]
    catch_up(*args, maxFilesPerTrigger=1)
    backfill_batch(feed, f"{tmp_root}/batch")
    for table in TABLES:
        streamed, whole = (read_table_or_empty(spark, f"{tmp_root}/{out}", table) for out in ("tables", "batch"))
        streamed, whole = (t.drop("batch_id", "loaded_at") for t in (streamed, whole))
        assert streamed.count() == whole.count() > 0
        assert streamed.exceptAll(whole.select(streamed.columns)).isEmpty()


def test_kafka_frame_passes_the_ingest(spark, data_dir, tmp_root):
    """The columns of Spark's Kafka source, from the stored topic."""
    feed = spark.read.parquet(f"{data_dir}/sf0.001/bike_feed.parquet")
    frame = feed.select(
        "key", "value", "topic", "partition", "offset", F.col("ts").alias("timestamp"), F.lit(0).alias("timestampType")
    )
    write_micro_batch(kafka_records(frame), 0, tmp_root)
    decoded = decode_feed(feed)
    assert read_table_or_empty(spark, tmp_root, "bikes").count() == decoded.where("valid").count()
    assert read_table_or_empty(spark, tmp_root, "rejects").count() == decoded.where("NOT valid").count()


def test_running_counts_go_on_after_restart(spark, data_dir, tmp_root):
    """New messages arrive after the restart, so lost counts would show."""
    feed = stage(spark, data_dir, f"{tmp_root}/staged", files=4)
    files = sorted(f for f in spark.read.parquet(f"{tmp_root}/staged").inputFiles())
    out, ckpt = f"{tmp_root}/out", f"{tmp_root}/ckpt"
    for part in (files[:2], files[2:]):
        spark.read.parquet(*part).write.mode("append").parquet(f"{tmp_root}/topic")
        src = topic_stream(spark, f"{tmp_root}/topic", maxFilesPerTrigger=1)
        jobs.start_running_counts(src, "type_of_cycle", out, ckpt, {"availableNow": True}).awaitTermination()
    got = {r["type_of_cycle"]: r["records"] for r in jobs.read_current(spark, out, ["type_of_cycle"]).collect()}
    want = valid_bikes(feed, keep=["type_of_cycle"]).groupBy("type_of_cycle").count().collect()
    assert got == {r["type_of_cycle"]: r["count"] for r in want}
    with pytest.raises(ValueError):
        jobs.start_running_counts(src, "type_of_cycle", out, f"{tmp_root}/other", {"availableNow": True})


def test_hourly_arrivals_and_deduplication_keep_every_record(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/bike_feed.parquet")
    arrivals = streams.arrivals_per_hour_stream(spark, f"{data_dir}/sf0.001").collect()
    hours = {r["h"]: r["count"] for r in feed.groupBy(F.date_trunc("hour", "ts").alias("h")).count().collect()}
    assert {r["window_start"]: r["records"] for r in arrivals} == hours
    kept = streams.dedup_within_watermark(spark, f"{data_dir}/sf0.001")
    versions = valid_bikes(feed, keep=["registration_updated_at"]).select("id", "registration_updated_at").distinct()
    assert kept.select("id", "registration_updated_at").distinct().count() == versions.count()
    assert kept.count() <= feed.count()


def test_theft_alerts_once_per_id(spark, data_dir, tmp_root):
    stage(spark, data_dir, f"{tmp_root}/topic", files=3)
    out, ckpt = f"{tmp_root}/out", f"{tmp_root}/ckpt"
    q = jobs.start_theft_alerts(topic_stream(spark, f"{tmp_root}/topic", maxFilesPerTrigger=1), out, ckpt, {"availableNow": True})
    q.awaitTermination()
    alerts = jobs.read_changelog(spark, out)
    assert alerts.count() == alerts.select("id").distinct().count() > 0


def test_merged_current_bikes_have_one_stored_row_per_id(spark, data_dir, tmp_root):
    feed = stage(spark, data_dir, f"{tmp_root}/topic", files=3)
    out, ckpt = f"{tmp_root}/out", f"{tmp_root}/ckpt"
    q = jobs.start_current_bikes(topic_stream(spark, f"{tmp_root}/topic", maxFilesPerTrigger=1), out, ckpt, {"availableNow": True})
    q.awaitTermination()
    fields = ["id", "partition", "offset", *jobs.CURRENT_FIELDS]
    valid = valid_bikes(feed, keep=jobs.CURRENT_FIELDS)
    want = sorted(map(str, latest_state(valid, jobs.CURRENT_FIELDS).select(*fields).collect()))
    assert sorted(map(str, read_merged(spark, out).select(*fields).collect())) == want
    assert read_merged(spark, out).count() == len(want) and spark.read.parquet(f"{out}/merges").agg(F.max("batch_id")).first()[0] == 2
    # The same by hand, with the last batch merged three times.
    files = spark.read.parquet(f"{tmp_root}/topic").inputFiles()
    for batch, file in [*enumerate(files), (2, files[2]), (2, files[2])]:
        merge_batch(valid_bikes(spark.read.parquet(file), keep=jobs.CURRENT_FIELDS), batch, f"{tmp_root}/by-hand", "id", latest_order())
    assert sorted(map(str, read_merged(spark, f"{tmp_root}/by-hand").select(*fields).collect())) == want


def test_merge_rewrites_only_the_buckets_it_touches(spark, tmp_root):
    rows = spark.range(1000).select("id", F.lit(0).alias("at"), F.lit("old").alias("value"))
    merge_batch(rows, 0, tmp_root, "id", F.col("at"))
    merge_batch(spark.createDataFrame([(5, 1, "new"), (6, -1, "late"), (7000, 0, "added")], "id long, at int, value string"), 1, tmp_root, "id", F.col("at"))
    got = {r["id"]: r["value"] for r in read_merged(spark, tmp_root).collect()}
    assert got == {**{i: "old" for i in range(1000)}, 5: "new", 7000: "added"}
    assert spark.read.parquet(f"{tmp_root}/merges").where("batch_id = 1").count() <= 3
    assert spark.read.parquet(f"{tmp_root}/rows").where("batch_id = 1").count() < 250


def test_figures_of_each_micro_batch(spark, data_dir, tmp_root):
    feed = stage(spark, data_dir, f"{tmp_root}/topic", files=3)
    args = (spark, f"{tmp_root}/topic", f"{tmp_root}/out", f"{tmp_root}/ckpt")
    failed = []

    def fail_once(table, batch_id):
        if table == FIGURES and batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure")

    with pytest.raises(StreamingQueryException):
        catch_up(*args, tables=(*TABLES, FIGURES), on_written=fail_once, maxFilesPerTrigger=1)
    catch_up(*args, tables=(*TABLES, FIGURES), maxFilesPerTrigger=1)
    figures = read_table_or_empty(spark, args[2], FIGURES).collect()
    decoded = decode_feed(feed, carry=("partition", "offset"))
    valid = {(r["partition"], r["offset"]): r["valid"] for r in decoded.collect()}
    rejects = {(r["partition"], r["offset"]): r["reason"] for r in rejects_of(decoded).collect()}
    assert {r["batch_id"] for r in figures} == {0, 1, 2} and sum(r["records"] for r in figures) == feed.count()
    for r in figures:
        own = [k for k in valid if k[0] == r["partition"] and r["first_offset"] <= k[1] <= r["last_offset"]]
        reasons = [rejects.get(k) for k in own]
        assert (r["records"], r["valid"]) == (len(own), sum(valid[k] for k in own))
        assert (r["malformed"], r["no_entity"]) == (reasons.count("malformed"), reasons.count("no_entity"))


def test_repeated_batches_replace_their_rows_in_catalog_tables(spark, tmp_root):
    from velocast.sources.tables import write_table_partition

    database = tmp_root.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_root}'")
    for batch, ids in [(0, [1, 2]), (1, [3]), (1, [3, 4])]:
        rows = spark.createDataFrame([(i,) for i in ids], "id long").withColumn("batch_id", F.lit(batch).cast("long"))
        write_table_partition(rows, f"{database}.bikes")
    assert sorted((r["batch_id"], r["id"]) for r in spark.table(f"{database}.bikes").collect()) == [(0, 1), (0, 2), (1, 3), (1, 4)]
