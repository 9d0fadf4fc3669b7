"""The feeder: search pages to hit ids, detail requests, fetch, publish and per-poll outcome.

One poll reads a search page, lists the id of each hit in page order
(duplicates kept), requests each id's detail record and publishes every
successful detail body unchanged as a topic message.

Requests run inside Spark tasks through `mapInArrow`, a set number at once in each
task, so concurrency doesn't depend on how many ids a page lists.
The transport is a plain function `fetch(url) -> (status, body, error)`:
an HTTP client by default, or recorded responses for replays and tests. A
fetch that Spark may repeat when a task is retried must be stored once before
anything reads it: `plans.feeder.run_polls` writes the fetch results
first, then publishes and judges the polls from the stored copy.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.json import JSON_OPTIONS, element_texts, json_object_text, parse_single
from velocast.functions.text import is_2xx

Fetch = Callable[[str], tuple]

SEARCH_PAGE = T.StructType([T.StructField("bikes", T.ArrayType(T.StringType()))])
HIT_ID = T.StructType([T.StructField("id", T.LongType())])

FETCH_RESULT = T.StructType(
    [
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)
RESULT_TYPES = [pa.int32(), pa.string(), pa.string(), pa.int32(), pa.timestamp("us", "UTC")]
AT_ONCE = 128  # requests whose responses a task holds


def check_urls(search_url: str | None, detail_url: str | None) -> None:
    """Fail before any request is made when either endpoint is missing."""
    if not search_url:
        raise ValueError("the search URL is empty")
    if not detail_url:
        raise ValueError("the detail URL is empty")


def http_fetch(timeout_s: float = 10.0) -> Fetch:
    """A transport over HTTP(S): (status, body, error); a status without body on HTTP errors."""

    def fetch(url: str) -> tuple:
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body, None
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"

    return fetch


def recorded_response(url: str, answer: dict) -> tuple:
    """A transport for replays: the response that was recorded for this request."""
    return answer["status"], answer["body"], answer["error"]


def fetch_urls(
    requests: DataFrame,
    fetch: Fetch,
    url_col: str = "url",
    partitions: int | None = None,
    in_flight: int = 8,
    recorded: str | None = None,
) -> DataFrame:
    """Add status, body, error, elapsed_ms and requested_at by calling `fetch` for each URL.

    A failure is a row with a null status and an error text, never an exception. Requests
    are spread over `partitions` tasks, by default as many as the cluster runs at once, and each task
    has up to `in_flight` of them under way at the same time. `recorded` names a column that is handed to `fetch` with the URL and
    left out of the result, such as the response to give in a replay.
    """
    partitions = partitions or requests.sparkSession.sparkContext.defaultParallelism
    kept = [f for f in requests.schema.fields if f.name != recorded]
    out_schema = T.StructType(kept + list(FETCH_RESULT.fields))

    def one(url: str, *answer: dict) -> tuple:
        started = datetime.now(timezone.utc)
        t0 = time.monotonic()
        try:
            status, body, error = fetch(url, *answer)
        except Exception as e:
            status, body, error = None, None, f"{type(e).__name__}: {e}"
        return status, body, error, int((time.monotonic() - t0) * 1000), started

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                # Responses leave in small batches, so that a task never holds many of them.
                for part in (batch.slice(at, AT_ONCE) for at in range(0, batch.num_rows, AT_ONCE)):
                    answers = [part.column(recorded).to_pylist()] if recorded else []
                    results = zip(*pool.map(one, part.column(url_col).to_pylist(), *answers), strict=True)
                    columns = [part.column(f.name) for f in kept] + [pa.array(r, t) for r, t in zip(results, RESULT_TYPES, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=out_schema.names)

    return requests.repartition(partitions).mapInArrow(run, out_schema)


def fetch_search_pages(polls: DataFrame, fetch: Fetch, partitions: int | None = None, **options) -> DataFrame:
    """Request each poll's search URL (`poll_id`, `url`), adding status, body and error."""
    return fetch_urls(polls, fetch, "url", partitions, **options)


def fetch_details(requests: DataFrame, fetch: Fetch, partitions: int | None = None, **options) -> DataFrame:
    """Request every hit's detail URL, many at the same time; a failure is a row, not an error."""
    return fetch_urls(requests, fetch, "url", partitions, **options)


def parse_search_pages(polls: DataFrame) -> DataFrame:
    """Add `bikes` (hits as JSON texts), `search_ok` and `hits` (null unless the search succeeded).

    A search succeeds when its status is 2xx and its body is a JSON object whose
    `bikes` key holds an array.
    """
    page = parse_single(F.col("body"), SEARCH_PAGE)
    staged = polls.withColumn("_page", page)
    ok = is_2xx(F.col("status")) & F.col("_page.bikes").isNotNull()
    return staged.select(
        *polls.columns,
        F.when(ok, element_texts(F.col("_page.bikes"), F.col("body"), "$.bikes")).alias("bikes"),
        ok.alias("search_ok"),
        F.when(ok, F.size(F.col("_page.bikes"))).cast("int").alias("hits"),
    )


def hit_id(elem: Column) -> Column:
    """The id of a search hit when the hit is an object whose id is a JSON integer."""
    return F.when(json_object_text(elem), F.from_json(elem, HIT_ID, JSON_OPTIONS).getField("id"))


def search_hits(pages: DataFrame, carry: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """One row per hit of each successful page: carried columns, pos and bike_id."""
    return pages.where("search_ok").select(*carry, F.posexplode("bikes").alias("pos", "_hit")).select(
        *carry, F.col("pos").cast("int"), hit_id(F.col("_hit")).alias("bike_id")
    )


def detail_requests(hits: DataFrame, detail_url: str) -> DataFrame:
    """The detail URL of every hit: the base URL followed by the id as the search gave it."""
    ref = F.col("bike_id").cast("string")
    return hits.where(F.col("bike_id").isNotNull()).select(
        "poll_id", "pos", ref.alias("bike_ref"), F.concat(F.lit(detail_url), ref).alias("url")
    )


def publishable(fetches: DataFrame) -> DataFrame:
    """Successful detail responses as topic messages: the body exactly as received."""
    return fetches.where(is_2xx(F.col("status"))).select("poll_id", "pos", "request_id", F.col("body").alias("value"))


def poll_outcomes(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Judge each poll: search_failed, search_empty, detail_failed or ok, with counts.

    `fetches` holds one row per detail request (poll_id, pos, request_id, status).
    A poll fails its details when a hit position has no request, or a request has
    no or a non-2xx status. `failed` counts hit positions without a 2xx request.
    """
    ok = is_2xx(F.col("status"))
    per_poll = fetches.groupBy("poll_id").agg(
        F.count_distinct(F.when(ok, F.col("request_id"))).alias("fetched_ok"),
        F.bool_or(~F.coalesce(ok, F.lit(False))).alias("_bad"),
    )
    positions = fetches.groupBy("poll_id", "pos").agg(F.bool_or(F.coalesce(ok, F.lit(False))).alias("_pos_ok"))
    p = pages.select("poll_id", "search_ok", "hits")
    in_page = positions.join(p.select("poll_id", "hits"), "poll_id").where(
        (F.col("pos") >= 0) & (F.col("pos") < F.col("hits"))
    )
    pos_counts = in_page.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("_requested"), F.count_if("_pos_ok").alias("_ok_positions")
    )
    j = p.join(per_poll, "poll_id", "left").join(pos_counts, "poll_id", "left")
    requested = F.coalesce(F.col("_requested"), F.lit(0))
    ok_positions = F.coalesce(F.col("_ok_positions"), F.lit(0))
    outcome = (
        F.when(~F.col("search_ok"), F.lit("search_failed"))
        .when(F.col("hits") == 0, F.lit("search_empty"))
        .when((requested < F.col("hits")) | F.coalesce(F.col("_bad"), F.lit(False)), F.lit("detail_failed"))
        .otherwise(F.lit("ok"))
    )
    failed = F.coalesce(F.col("hits") - ok_positions, F.lit(0))
    return j.select(
        "poll_id",
        outcome.alias("outcome"),
        F.col("hits"),
        F.coalesce(F.col("fetched_ok"), F.lit(0)).cast("long").alias("fetched_ok"),
        failed.cast("long").alias("failed"),
    )
