"""The feeder with an injected transport: no network or server is used.

Search pages and detail bodies below are made up for the tests.
"""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from velocast.operators.feeder import (
    check_urls,
    detail_requests,
    fetch_urls,
    parse_search_pages,
    poll_outcomes,
    publishable,
    search_hits,
)
from velocast.sources.topic import publish, published_requests, topic_batch
from velocast.streaming.ingest import catch_up, read_table_or_empty

POLLS = "poll_id bigint, status int, body string"


def test_empty_urls_fail_before_any_request():
    with pytest.raises(ValueError):
        check_urls("", "")
    with pytest.raises(ValueError):
        check_urls("", "https://api.example/bikes/")
    with pytest.raises(ValueError):
        check_urls("https://api.example/search", "")


def test_outcomes_of_each_case(spark):
    page = json.dumps({"bikes": [{"id": 1}, {"id": 2}, {"id": 2}]})
    polls = spark.createDataFrame(
        [(1, None, None), (2, 503, "<html>busy</html>"), (3, 200, '{"bikes":[]}'), (4, 200, page),
         (5, 200, page), (6, 200, page[:10]), (7, 200, page)],
        POLLS,
    )
    pages = parse_search_pages(polls)
    fetches = spark.createDataFrame(
        [(40, 4, 0, 200), (41, 4, 1, 404), (42, 4, 2, 200),
         (50, 5, 0, 200), (51, 5, 1, 200), (52, 5, 2, 200)],
        "request_id bigint, poll_id bigint, pos int, status int",
    )
    got = {r["poll_id"]: (r["outcome"], r["hits"], r["fetched_ok"], r["failed"]) for r in poll_outcomes(pages, fetches).collect()}
    assert got == {
        1: ("search_failed", None, 0, 0), 2: ("search_failed", None, 0, 0), 3: ("search_empty", 0, 0, 0),
        4: ("detail_failed", 3, 2, 1), 5: ("ok", 3, 3, 0), 6: ("search_failed", None, 0, 0),
        7: ("detail_failed", 3, 0, 3),
    }
    hits = search_hits(pages).where("poll_id = 4").orderBy("pos").collect()
    assert [(h["pos"], h["bike_id"]) for h in hits] == [(0, 1), (1, 2), (2, 2)]


def test_fetch_with_injected_transport_and_publish(spark, tmp_root):
    bodies = {
        "https://api.example/bikes/1": (200, '{"bike":{"id":1,"title":"Ünïcode"}}', None),
        "https://api.example/bikes/2": (404, '{"error":"Not found"}', None),
    }

    def fake_fetch(url):
        if url not in bodies:
            raise TimeoutError("no answer")
        return bodies[url]

    page = json.dumps({"bikes": [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 1}]})
    pages = parse_search_pages(spark.createDataFrame([(7, 200, page)], POLLS))
    requests = detail_requests(search_hits(pages), "https://api.example/bikes/")
    fetched = fetch_urls(requests, fake_fetch, partitions=2).withColumn("request_id", F.col("pos").cast("long"))
    stored_path = f"{tmp_root}/fetches"
    fetched.write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    rows = {r["pos"]: r for r in stored.collect()}
    assert rows[0]["status"] == 200 and rows[1]["status"] == 404 and rows[2]["status"] is None
    assert "TimeoutError" in rows[2]["error"] and rows[3]["body"] == rows[0]["body"]
    msgs = publishable(stored)
    publish(msgs, f"{tmp_root}/topic")
    lines = [r["value"].decode() for r in topic_batch(spark, f"{tmp_root}/topic", "json").collect()]
    assert sorted(lines) == sorted([bodies["https://api.example/bikes/1"][1]] * 2)
    out = {r["poll_id"]: r["outcome"] for r in poll_outcomes(pages, stored).collect()}
    assert out == {7: "detail_failed"}


def test_unwritable_sink_fails(spark, tmp_root):
    msgs = spark.createDataFrame([("x",)], "value string")
    local = tmp_root.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    with open(f"{local}/plain-file", "w") as fh:
        fh.write("a file where the sink expects a folder")
    with pytest.raises(Exception):
        publish(msgs, f"{tmp_root}/plain-file/inside")


def test_poll_registry_publishes_successful_bodies(spark, data_dir):
    from velocast.plans.feeder import poll_registry

    base = f"{data_dir}/sf0.01"
    out = poll_registry(spark, base)
    fetches = spark.read.parquet(f"{base}/detail_fetches.parquet").distinct()
    ok = fetches.where(F.col("status").between(200, 299))
    assert out.count() == ok.count()
    assert out.select("request_id").distinct().count() == out.count()


def test_live_poll_with_injected_transport(spark, tmp_root):
    from velocast.plans.feeder import live_poll

    # Made-up registry responses served by an in-process transport.
    pages = {"https://search.example/?page=1": (200, json.dumps({"bikes": [{"id": 7}, {"id": 8}, {"id": "x"}]}), None)}
    details = {
        "https://api.example/bikes/7": (200, '{"bike":{"id":7}}', None),
        "https://api.example/bikes/8": (200, '{"bike":{"id":8}}', None),
    }

    def transport(url):
        return pages.get(url) or details.get(url) or (404, '{"error":"Not found"}', None)

    out = live_poll(spark, "https://search.example/?page=1", "https://api.example/bikes/", f"{tmp_root}/poll", fetch=transport)
    row = out.first()
    # The hit with a non-integer id gets no request, so the poll has a failed position.
    assert (row["outcome"], row["hits"], row["fetched_ok"], row["failed"]) == ("detail_failed", 3, 2, 1)
    published = sorted(r["value"].decode() for r in topic_batch(spark, f"{tmp_root}/poll/topic", "json").collect())
    assert published == ['{"bike":{"id":7}}', '{"bike":{"id":8}}']
    with pytest.raises(ValueError):
        live_poll(spark, "", "https://api.example/bikes/", f"{tmp_root}/poll2", fetch=transport)


@pytest.mark.parametrize("fmt", ["json", "parquet", "orc"])
def test_published_topic_can_be_ingested(spark, tmp_root, fmt):
    """Made-up bodies: line breaks, a null, text that is no JSON; published in two goes."""
    bodies = ['{"bike":\r\n{"id":1,"title":"Ü"}}\n', '{"bike":{"id":2,"components":[{"id":5}]}}', None, "<html>", '{"bike":{"id":1}}']
    for part in (bodies[:3], bodies[3:]):
        publish(spark.createDataFrame([(b,) for b in part], "value string").repartition(2), f"{tmp_root}/topic", fmt)
    catch_up(spark, f"{tmp_root}/topic", f"{tmp_root}/out", f"{tmp_root}/checkpoint", fmt=fmt)
    records = topic_batch(spark, f"{tmp_root}/topic", fmt).collect()
    assert sorted(map(str, (r["value"] and r["value"].decode() for r in records))) == sorted(map(str, bodies))
    assert len({(r["partition"], r["offset"]) for r in records}) == len(bodies)
    tables = {t: read_table_or_empty(spark, f"{tmp_root}/out", t).collect() for t in ("bikes", "rejects", "components")}
    assert sorted(r["id"] for r in tables["bikes"]) == [1, 1, 2] and len(tables["rejects"]) == 2
    keys = {(r["partition"], r["offset"]): r["id"] for r in tables["bikes"]}
    assert len(keys) == 3 and [keys[r["partition"], r["offset"]] for r in tables["components"]] == [2]


def test_requests_of_a_task_overlap(spark):
    """Every request sees how many are under way in its process."""
    urls = spark.createDataFrame([(str(i),) for i in range(24)], "url string")
    under_way = []

    def slow(url):
        under_way.append(url)
        time.sleep(0.2)
        seen = len(under_way)
        under_way.remove(url)
        return 200, str(seen), None

    got = fetch_urls(urls, slow, partitions=1, in_flight=4).collect()
    assert sorted(r["url"] for r in got) == sorted(map(str, range(24)))
    assert 1 < max(int(r["body"]) for r in got) <= 4


def test_repeated_poll_sends_only_what_is_missing(spark, tmp_root):
    """Made-up registry: the run fails after the first of three sends, then goes on."""
    from velocast.plans.feeder import run_polls

    page = json.dumps({"bikes": [{"id": i} for i in range(30)]})

    def transport(url):
        if url == "search":
            return 200, page, None
        return (404, "", None) if url.endswith("7") else (200, f"{url} at {time.time_ns()}", None)

    def requests_of(pages):
        return detail_requests(search_hits(pages), "bike/").withColumn("request_id", F.col("pos").cast("long"))

    def fail(k):
        raise RuntimeError("made-up failure while publishing")

    polls = spark.createDataFrame([(1, "search")], "poll_id long, url string")
    out = f"{tmp_root}/poll"
    with pytest.raises(RuntimeError):
        run_polls(polls, requests_of, out, transport, sends=3, on_sent=fail)
    first = {tuple(r) for r in published_requests(spark, f"{out}/topic").collect()}
    assert 0 < len(first) < 27
    for _ in range(2):
        due = {(r["request_id"], r["value"]) for r in run_polls(polls, requests_of, out, transport, sends=3).collect()}
        held = [tuple(r) for r in published_requests(spark, f"{out}/topic").collect()]
        assert len(held) == 27 and first <= set(held) and {(r[0], r[3]) for r in held} == due
        assert [r["outcome"] for r in spark.read.parquet(f"{out}/outcomes").collect()] == ["detail_failed"]
