"""A message or page must be exactly one JSON value; bodies and long chains survive unchanged."""

import datetime as dt
import json

from pyspark.sql import functions as F

from velocast.operators.decode import decode_feed, decode_nested, rejects_of
from velocast.operators.feeder import fetch_urls, parse_search_pages, search_hits
from velocast.operators.graph import connected_components
from velocast.operators.quality import with_bike_map
from velocast.plans.current import stale_bikes
from velocast.plans.feeder import refetch_queue
from velocast.sources.topic import publish, topic_batch
from velocast.streaming.ingest import tables_of

# Made-up message values and the reason each is rejected for; None: a usable message.
VALUES = [
    ('{"bike":{"id":1}}', None), (' {"bike":{"id":2,"year":"x"}}\n', None), ('{"bike":{"id":1}} {"x":2}', "malformed"),
    ('{"bike":{"id":1}},{"x":2}', "malformed"), ('{"bike":{"id":1}} x}', "malformed"), ("1 2", "malformed"), ("1", "no_entity"),
    ("", "malformed"), ("{}", "no_entity"), ('{"bike":{"id":"1"}}', "no_entity"), ("]", "malformed"),
]


def test_messages_are_one_json_value(spark):
    rows = [(0, i, v.encode()) for i, (v, _) in enumerate(VALUES)]
    feed = spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn("ts", F.current_timestamp())
    reasons = {r["offset"]: r["reason"] for r in rejects_of(decode_feed(feed)).collect()}
    assert [reasons.get(i) for i in range(len(VALUES))] == [reason for _, reason in VALUES]
    assert with_bike_map(feed).count() == 2
    assert {r["offset"] for r in decode_nested(feed).where("bike.id IS NOT NULL").collect()} == {0, 1}


def test_search_page_with_trailing_text_fails(spark):
    pages = spark.createDataFrame([(1, 200, '{"bikes":[]}'), (2, 200, '{"bikes":[]} {}')], "poll_id long, status int, body string")
    assert {r["poll_id"]: r["search_ok"] for r in parse_search_pages(pages).collect()} == {1: True, 2: False}


def test_published_body_keeps_its_line_breaks(spark, tmp_root):
    body = '{"bike":\r\n{"id":1}}\n'
    publish(spark.createDataFrame([(body,)], "value string"), tmp_root)
    assert [r["value"].decode() for r in topic_batch(spark, tmp_root, "json").collect()] == [body]


def test_requests_of_one_page_run_in_several_tasks(spark):
    urls = spark.createDataFrame([(str(i),) for i in range(40)], "url string").coalesce(1)
    fetched = fetch_urls(urls, lambda url: (200, url, None))
    assert fetched.select(F.spark_partition_id()).distinct().count() > 1


def test_long_chain_is_one_group(spark):
    """2,000 ids in a shuffled order, each sharing a key with the next."""
    ids = [(7919 * i) % 2003 for i in range(2000)]
    edges = [(a, k) for k, pair in enumerate(zip(ids, ids[1:], strict=False)) for a in pair]
    got = connected_components(spark.createDataFrame(edges, "id long, key long")).collect()
    assert len(got) == 2000 and {(r["group_id"], r["group_size"]) for r in got} == {(min(ids), 2000)}


def test_stale_bikes_and_refetch_queue(spark, tmp_root):
    def at(day):
        return dt.datetime(2026, 3, 1) + dt.timedelta(days=day)

    # Made-up messages: (id, stolen, day).
    messages = [(1, "true", 0), (2, "false", 0), (3, "true", 0), (3, "true", 40), (4, "true", 10), (5, '"true"', 0)]
    rows = [(0, i, at(d), f'{{"bike":{{"id":{b},"stolen":{s}}}}}'.encode()) for i, (b, s, d) in enumerate(messages)]
    spark.createDataFrame(rows, "partition int, offset long, ts timestamp, value binary").write.parquet(f"{tmp_root}/bike_feed.parquet")
    assert [r["id"] for r in stale_bikes(spark, tmp_root).collect()] == [1]
    good = '{"bike":{"id":1}}'
    fetches = [(1, "a", 0, 200, good), (2, "a", 1, 500, None), (3, "a", 2, 200, good[:-1]), (4, "b", 0, None, None), (5, "b", 1, 200, good), (6, "c", 0, None, None)]
    rows = [(r, 1, 0, b, "u", at(d), s, 1, body, None) for r, b, d, s, body in fetches]
    schema = "request_id long, poll_id long, pos int, bike_ref string, url string, requested_at timestamp, status int, elapsed_ms int, body string, error string"
    spark.createDataFrame(rows + rows[:2], schema).write.parquet(f"{tmp_root}/detail_fetches.parquet")
    got = {tuple(r) for r in refetch_queue(spark, tmp_root).collect()}
    assert got == {("a", 3, at(2), 200, 2, at(0)), ("c", 6, at(0), None, 1, None)}


def test_strings_that_look_like_objects_give_no_rows(spark):
    """Made-up messages: strings and objects with the same characters."""
    fake, real = json.dumps('{"id":5}'), '{"id":6}'
    bodies = [
        f'{{"bike":{{"id":1,"stolen_record":{fake},"public_images":[{fake},{real},null],"components":[{real}, {fake}]}}}}',
        f'{{"bike":{{"id":2,"stolen_record":{real},"title":{fake},"components":[{fake.replace("{", chr(92) + "u007B")}]}}}}',
    ]
    rows = [(0, k, b.encode()) for k, b in enumerate(bodies)]
    feed = spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn("ts", F.current_timestamp())
    tables = {name: [(r["bike_id"], r["id"]) for r in table.collect()] for name, table in tables_of(decode_feed(feed)).items() if name in ("theft_records", "images", "components")}
    assert tables == {"theft_records": [(2, 6)], "images": [(1, 6)], "components": [(1, 6)]}
    pages = parse_search_pages(spark.createDataFrame([(1, 200, f'{{"bikes":[{fake},{real}]}}')], "poll_id long, status int, body string"))
    assert [r["bike_id"] for r in search_hits(pages).orderBy("pos").collect()] == [None, 6]
