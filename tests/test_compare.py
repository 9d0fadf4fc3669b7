"""Differences of tables without a shared history, and reports kept current from changes."""

import json

from pyspark.sql import functions as F

from velocast.operators.compare import compare_by_key, differing_ranges
from velocast.operators.reports import grouped_report, latest_report
from velocast.plans import feeder, versions
from velocast.streaming.ingest import backfill_batch, catch_up, read_table_or_empty


def test_planted_differences_are_found(spark):
    rows = spark.range(20_000).select((F.col("id") * 977 - 10**6).alias("id"), F.concat(F.lit("v"), "id").alias("value"))
    one = F.col("id").isin(977 * 5 - 10**6, 977 * 19_000 - 10**6)
    changed = rows.withColumn("value", F.when(one, "other").otherwise(F.col("value"))).where(F.col("id") != 977 * 7 - 10**6)
    changed = changed.union(spark.createDataFrame([(2**62, None)], "id long, value string"))
    assert differing_ranges(rows, rows.orderBy(F.rand()), "id") is None
    inside = differing_ranges(rows, changed, "id")
    assert 3 <= rows.where(inside).count() < 3000
    got = {r["id"]: (r["a"] and r["a"]["value"], r["b"] and r["b"]["value"], r["fields"]) for r in compare_by_key(rows, changed, "id").collect()}
    assert got == {
        977 * 5 - 10**6: ("v5", "other", ["value"]),
        977 * 19_000 - 10**6: ("v19000", "other", ["value"]),
        977 * 7 - 10**6: ("v7", None, None),
        2**62: (None, None, None),
    }
    assert compare_by_key(rows.limit(0), rows.limit(0), "id").count() == 0


def test_rows_without_key_and_repeated_rows_count(spark):
    a = spark.createDataFrame([(None, "x"), (1, "y"), (1, "y"), (2, None)], "id long, value string")
    for b, ids in (([(None, "z"), (1, "y"), (1, "y"), (2, None)], [None]), ([(None, "x"), (1, "y"), (2, None)], [1, 1])):
        inside = differing_ranges(a, spark.createDataFrame(b, a.schema), "id")
        assert [r["id"] for r in a.where(inside).collect()] == ids


def test_streamed_and_backfilled_bikes_are_equal(spark, data_dir, tmp_root):
    location = f"{data_dir}/sf0.001/bike_feed.parquet"
    catch_up(spark, location, f"{tmp_root}/streamed", f"{tmp_root}/ckpt")
    backfill_batch(spark.read.parquet(location), f"{tmp_root}/batch")
    streamed, batch = (read_table_or_empty(spark, f"{tmp_root}/{o}", "bikes").drop("batch_id", "loaded_at") for o in ("streamed", "batch"))
    assert differing_ranges(streamed, batch, "id") is None
    lost = batch.where("offset % 40 != 3")
    inside = differing_ranges(streamed, lost, "id")
    missing = batch.where("offset % 40 = 3")
    assert streamed.where(inside).exceptAll(lost.where(inside)).count() == missing.count() > 0


def test_bikes_that_differ_from_the_registry(spark, tmp_root):
    """Made-up messages and responses."""

    def body(i, **fields):
        return json.dumps({"bike": {"id": i, "registration_updated_at": 5, **fields}})

    topic = [body(1, title="a"), body(2, title="a", year=1999), body(3), body(4, components=[{"id": 1, "rear": True}]), body(6, stolen_record="{}")]
    rows = [(0, k, 0, t.encode()) for k, t in enumerate(topic)]
    feed = spark.createDataFrame(rows, "partition int, offset long, t int, value binary")
    feed.withColumn("ts", F.timestamp_seconds("t")).write.parquet(f"{tmp_root}/bike_feed.parquet")
    answers = [(200, body(1, title="a")), (200, body(2, title="b")), (500, body(3)), (200, body(4, components=[{"rear": True, "id": 1}])), (200, body(5)), (200, body(6))]
    fetches = spark.createDataFrame([(k, s, t) for k, (s, t) in enumerate(answers)], "request_id long, status int, body string")
    fetches.withColumn("requested_at", F.current_timestamp()).write.parquet(f"{tmp_root}/detail_fetches.parquet")
    got = sorted(tuple(r) for r in feeder.compare_bikes_with_registry(spark, tmp_root).collect())
    assert got == [(2, "changed", ["title", "year"], 5, 5), (3, "topic_only", None, 5, None), (5, "registry_only", None, None, 5)]


def test_kept_report_equals_recount_of_any_version(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    report = versions.bike_report_by_version(spark, base)
    table, _ = versions.build_bike_table(spark, base)
    last = table.last_version()
    location = report.inputFiles()[0].rsplit("/", 1)[0]
    changed = [r["version"] for r in report.where("dimension = 'year'").select("version").distinct().orderBy("version").collect()]
    assert len(changed) > 2
    for v in {0, changed[1], changed[-1], last}:
        kept = {tuple(r) for r in latest_report(spark, location, v).where("records > 0").collect()}
        assert kept == {tuple(r) for r in grouped_report(table.snapshot(v), ["type_of_cycle", "year"]).collect()}
    counts = report.groupBy("version", "dimension", "value").count()
    assert counts.where("count > 1").isEmpty()
