"""Jobs of the feeder: polls replayed from recorded responses, hits, outcomes and fetch health.

`search_polls` records each poll's search response and `detail_fetches` each
detail response, so a replay runs the same Spark job as a live poll with the
recorded responses standing in for the network.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.text import is_2xx, status_class
from velocast.functions.time import utc_date, utc_hour
from velocast.operators.compare import compare_by_key
from velocast.operators.decode import parse_envelope, valid_bikes
from velocast.operators.feeder import (
    Fetch,
    check_urls,
    detail_requests,
    fetch_details,
    fetch_search_pages,
    hit_id,
    http_fetch,
    parse_search_pages,
    poll_outcomes as judge_polls,
    publishable,
    recorded_response,
    search_hits,
)
from velocast.operators.reports import approx_quantiles
from velocast.operators.state import latest_state
from velocast.plans.common import bikes, feed
from velocast.schemas import BIKE_KEYS
from velocast.session import checkpoint_root, scratch_dir
from velocast.sources.tables import not_stored, read_table
from velocast.sources.topic import publish_once, topic_stream
from velocast.streaming.ingest import catalog_table, start_ingest

POLL_COLUMNS = ["poll_id", "polled_at", "url", "status", "body"]
FETCH_COLUMNS = ["bike_ref", "request_id", "requested_at", "status", "body"]


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_search_pages(read_table(spark, base_dir, "search_polls", POLL_COLUMNS))


def _fetches(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Recorded detail requests; identical rows (a request logged twice) count once."""
    return read_table(spark, base_dir, "detail_fetches", columns).distinct()


def _check_recorded_urls(polls: DataFrame, fetches: DataFrame) -> None:
    """Fail before any publishing when a recorded search or detail URL is empty."""
    empty = polls.where(F.coalesce(F.col("url"), F.lit("")) == "").select(F.lit("search")).union(
        fetches.where(F.coalesce(F.col("url"), F.lit("")) == "").select(F.lit("detail"))
    )
    row = empty.limit(1).collect()
    if row:
        raise ValueError(f"the {row[0][0]} URL is empty")


def run_polls(
    polls: DataFrame,
    requests_of: Callable[[DataFrame], DataFrame],
    out_dir: str,
    fetch: Fetch,
    partitions: int | None = None,
    in_flight: int = 8,
    recorded: str | None = None,
    sink_fmt: str = "json",
    sends: int = 1,
    on_sent: Callable[[int], None] | None = None,
    **sink_options,
) -> DataFrame:
    """Request search pages and details, publish every successful detail body once, and judge the polls.

    `polls` has poll_id and url; `requests_of` turns parsed search pages into detail requests
    (request_id, poll_id, pos, url). Responses are stored under `out_dir` (`search`, `fetches`) before anything
    uses them. A run that failed can be repeated with the same `out_dir`: it sends only requests without a
    stored response, and publishes only what the topic lacks. Returns the messages (poll_id, pos, request_id, value).
    """
    spark, options = polls.sparkSession, {"in_flight": in_flight, "recorded": recorded}
    search, details, outcomes = (f"{out_dir}/{name}" for name in ("search", "fetches", "outcomes"))
    fetch_search_pages(not_stored(polls, search, "poll_id"), fetch, partitions, **options).write.mode("append").parquet(search)
    pages = parse_search_pages(spark.read.parquet(search))
    requests = not_stored(requests_of(pages), details, "request_id")
    fetch_details(requests, fetch, partitions, **options).write.mode("append").parquet(details)
    stored = spark.read.parquet(details)
    messages = publishable(stored)
    target = sink_options.pop("path", f"{out_dir}/topic") if sink_fmt != "kafka" else None
    publish_once(messages, target, sink_fmt, sends, on_sent, **sink_options)
    not_stored(judge_polls(pages, stored), outcomes, "poll_id").write.mode("append").parquet(outcomes)
    return messages


def replay_polls(spark: SparkSession, base_dir: str, out_dir: str, **options) -> DataFrame:
    """`run_polls` over all recorded polls, with the recorded responses in place of the network."""
    answer = F.struct("status", "body", "error").alias("answer")
    polls = read_table(spark, base_dir, "search_polls").select("poll_id", "url", answer)
    fetches = read_table(spark, base_dir, "detail_fetches").select("request_id", "poll_id", "pos", "bike_ref", "url", answer)
    _check_recorded_urls(polls, fetches)
    requests = fetches.dropDuplicates(["request_id"])  # a request that was logged twice is one request

    def requests_of(pages: DataFrame) -> DataFrame:
        return requests.join(pages.where("search_ok").select("poll_id"), "poll_id", "left_semi")

    return run_polls(polls, requests_of, out_dir, recorded_response, recorded="answer", **options)


def poll_registry(spark: SparkSession, base_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """All recorded polls end to end: search, hits, details, publish successful bodies, record outcomes.

    Returns the published messages with their poll, position and request id.
    """
    return replay_polls(spark, base_dir, out_dir or scratch_dir(spark, "poll"), **options)


def live_poll(
    spark: SparkSession,
    search_url: str,
    detail_url: str,
    out_dir: str,
    fetch: Fetch | None = None,
    poll_id: int = 0,
    **options,
) -> DataFrame:
    """One live poll: request the search page, fetch every hit's detail, publish, judge.

    Both URLs are checked before any request; options are those of `run_polls`. Returns the outcome row.
    """
    check_urls(search_url, detail_url)
    polls = spark.createDataFrame([(int(poll_id), search_url)], "poll_id bigint, url string")

    def requests_of(pages: DataFrame) -> DataFrame:
        number = F.col("poll_id") * F.lit(1_000_000) + F.col("pos")
        return detail_requests(search_hits(pages), detail_url).withColumn("request_id", number)

    run_polls(polls, requests_of, out_dir, fetch or http_fetch(), **options)
    return spark.read.parquet(f"{out_dir}/outcomes").where(F.col("poll_id") == int(poll_id))


def poll_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per poll: search_failed, search_empty, detail_failed or ok, with hit and fetch counts."""
    pages = _pages(spark, base_dir)
    fetches = _fetches(spark, base_dir, ["request_id", "poll_id", "pos", "status"])
    return judge_polls(pages, fetches)


def search_hit_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of each successful poll's hits, in page order and with duplicates."""
    return search_hits(_pages(spark, base_dir))


def new_bikes_per_poll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parseable poll: hits, distinct ids and ids no earlier poll listed.

    The ids of each page are kept once parsed, because three aggregations read them.
    """
    checkpoint_root(spark)
    ids = F.array_distinct(F.array_compact(F.transform("bikes", hit_id)))
    pages = _pages(spark, base_dir).where("search_ok").select("poll_id", "polled_at", "hits", ids.alias("ids")).checkpoint()
    listed = pages.select("poll_id", "polled_at", F.explode("ids").alias("bike_id"))
    first = listed.groupBy("bike_id").agg(F.min(F.struct("polled_at", "poll_id")).alias("_f"))
    new = first.groupBy(F.col("_f.poll_id").alias("poll_id")).agg(F.count(F.lit(1)).alias("new_ids"))
    return pages.join(new, "poll_id", "left").select(
        "poll_id",
        F.col("hits").cast("int"),
        F.size("ids").cast("long").alias("distinct_ids"),
        F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
    )


def refetch_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes whose newest detail request failed, with how often it failed since the last success.

    A request succeeds with a 2xx status and a body that is a usable bike message. Counting the
    failures takes two aggregations, so no task holds all requests of a bike.
    """
    fetches = read_table(spark, base_dir, "detail_fetches", FETCH_COLUMNS)
    bike = parse_envelope(F.col("body").cast("binary"), ["id"]).getField("bike").getField("id")
    ok = F.coalesce(is_2xx(F.col("status")) & bike.isNotNull(), F.lit(False))
    row = F.struct("requested_at", "request_id", "status").alias("r")
    # Identical rows count once; a checksum of the row tells them apart without moving their bodies.
    judged = fetches.select("bike_ref", row, ok.alias("ok"), F.xxhash64("status", "body").alias("answer")).distinct()
    success = judged.where("ok").groupBy("bike_ref").agg(F.max("r").alias("success"))
    failed = judged.where("NOT ok").join(success, "bike_ref", "left").where("success IS NULL OR r > success")
    queue = failed.groupBy("bike_ref").agg(
        F.max("r").alias("r"), F.count(F.lit(1)).alias("failures"), F.max("success.requested_at").alias("last_success_at")
    )
    return queue.select("bike_ref", "r.request_id", "r.requested_at", "r.status", "failures", "last_success_at")


def search_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bike id on search pages: polls listing it, first and last time seen."""
    hits = search_hits(_pages(spark, base_dir), ("poll_id", "polled_at")).where(F.col("bike_id").isNotNull())
    return hits.groupBy(F.col("bike_id").alias("id")).agg(
        F.count_distinct("poll_id").alias("polls"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    )


def fetch_status_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail requests per UTC hour and status class."""
    f = _fetches(spark, base_dir, ["request_id", "requested_at", "status"])
    return f.groupBy(utc_hour(F.col("requested_at")).alias("hour"), status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def fetch_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency of answered detail requests."""
    f = _fetches(spark, base_dir, ["request_id", "status", "elapsed_ms"]).where(F.col("status").isNotNull())
    return approx_quantiles(f, "elapsed_ms", [0.5, 0.9, 0.99], "elapsed_ms").select(
        "q", F.col("elapsed_ms").cast("int"), "n"
    )


def edit_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edits of one bike field at the same instant that disagree on the new value."""
    e = read_table(spark, base_dir, "bike_edits", ["edit_id", "bike_id", "field", "new_value", "requested_at"]).distinct()
    g = e.groupBy("bike_id", "field", "requested_at").agg(
        F.count_distinct("edit_id").alias("edits"),
        (F.count_distinct("new_value") + F.max(F.col("new_value").isNull().cast("int"))).alias("values_seen"),
    )
    return g.where(F.col("values_seen") >= 2).select(
        "bike_id", "field", "requested_at", F.col("edits").cast("long"), F.col("values_seen").cast("long")
    )



def registry_coverage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeder loss per UTC day: bikes listed on search pages versus bikes that reached the topic.

    listed: distinct integer ids on parseable search pages polled that day;
    published: distinct ids of valid topic records with record time that day;
    listed_published: ids in both; coverage: listed_published / listed.
    Both sides are reduced to distinct (day, id) pairs before one join.
    """
    hits = search_hits(_pages(spark, base_dir), ("poll_id", "polled_at")).where(F.col("bike_id").isNotNull())
    listed = hits.select(utc_date(F.col("polled_at")).alias("day"), F.col("bike_id").alias("id")).distinct()
    published = bikes(spark, base_dir, ["id"]).select(utc_date(F.col("ts")).alias("day"), "id").distinct()
    both = listed.withColumn("_l", F.lit(True)).join(
        published.withColumn("_p", F.lit(True)), ["day", "id"], "full_outer"
    )
    agg = both.groupBy("day").agg(
        F.count_if(F.col("_l")).alias("listed"),
        F.count_if(F.col("_p")).alias("published"),
        F.count_if(F.col("_l") & F.col("_p")).alias("listed_published"),
    )
    return agg.select(
        "day", "listed", "published", "listed_published",
        F.when(F.col("listed") > 0, F.col("listed_published") / F.col("listed")).cast("double").alias("coverage"),
    )


def compare_bikes_with_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes whose newest topic message differs from the newest detail response, or that only one side has.

    Both states are stored in the order of their ids, so that only ranges with differences are compared in full.
    """
    root = scratch_dir(spark, "compare")
    fetches = read_table(spark, base_dir, "detail_fetches").where(is_2xx(F.col("status")))
    responses = fetches.select(
        F.lit(0).alias("partition"), F.col("request_id").alias("offset"), F.col("requested_at").alias("ts"), F.col("body").cast("binary").alias("value")
    )
    sides = []
    for name, messages in (("topic", feed(spark, base_dir)), ("registry", responses)):
        state = latest_state(valid_bikes(messages), BIKE_KEYS).select(*[_plain_json(c).alias(c) for c in BIKE_KEYS])
        state.repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{root}/{name}")
        sides.append(spark.read.parquet(f"{root}/{name}"))
    missing = F.when(F.col("b").isNull(), "topic_only").when(F.col("a").isNull(), "registry_only").otherwise("changed")
    return compare_by_key(*sides, "id").select(
        "id",
        missing.alias("difference"),
        "fields",
        F.col("a.registration_updated_at").alias("topic_updated_at"),
        F.col("b.registration_updated_at").alias("registry_updated_at"),
    )


def _plain_json(column: str) -> Column:
    """Columns of JSON texts in one spelling, so that equal values are equal texts."""

    def plain(text: Column) -> Column:
        return F.coalesce(F.to_json(F.try_parse_json(text)), text)

    if column == "stolen_record":
        return plain(F.col(column))
    return F.transform(column, plain) if column in ("public_images", "components") else F.col(column)


def registry_to_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """From polled responses to catalog tables: publish, ingest, and count each bike's rows in every table.

    The tables are in a new database of their own, stored in the shared scratch folder.
    """
    root = scratch_dir(spark, "registry")
    database = root.rsplit("/", 1)[1].replace("-", "_")
    poll_registry(spark, base_dir, f"{root}/polls", sink_fmt="parquet", path=f"{root}/topic")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/tables'")
    records = topic_stream(spark, f"{root}/topic")
    start_ingest(records, None, f"{root}/checkpoint", {"availableNow": True}, database=database).awaitTermination()

    if not spark.catalog.tableExists(catalog_table(database, "bikes")):  # nothing was published
        return spark.createDataFrame([], "id bigint, messages bigint, theft_records bigint, images bigint, components bigint")

    def count(table: str, key: str, name: str) -> DataFrame:
        return spark.table(catalog_table(database, table)).groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias(name))

    out = count("bikes", "id", "messages")
    children = ["theft_records", "images", "components"]
    for name in children:
        out = out.join(count(name, "bike_id", name), "id", "left")
    return out.na.fill(0, children)


# DuckDB SQL of the expected rows over the same tables, registered as views by table name.
# A search page succeeds when its status is 2xx and its body is an object whose
# bikes key holds an array; each hit's id counts only when it is a JSON integer.
_PAGES_CTE = """
WITH p0 AS (
  SELECT poll_id, polled_at, status, body, coalesce(json_valid(body), false) AS jv FROM search_polls
), pages AS (
  SELECT poll_id, polled_at,
         coalesce(status BETWEEN 200 AND 299, false)
           AND (CASE WHEN jv THEN coalesce(json_type(body, '$.bikes') = 'ARRAY', false) ELSE false END) AS ok,
         body
  FROM p0
), hits AS (
  SELECT poll_id, polled_at, CAST(pos AS INTEGER) AS pos,
         json_extract(body, concat('$.bikes[', pos, ']')) AS hit
  FROM pages, range(CAST(json_array_length(body, '$.bikes') AS BIGINT)) AS r(pos)
  WHERE ok
), hit_ids AS (
  SELECT poll_id, polled_at, pos,
         CASE WHEN json_type(hit) = 'OBJECT' AND json_type(hit, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(hit->>'$.id' AS BIGINT) END AS bike_id
  FROM hits
)
"""

SEARCH_HIT_IDS_SQL = _PAGES_CTE + """
SELECT poll_id, pos, bike_id FROM hit_ids
"""

SEARCH_PRESENCE_SQL = _PAGES_CTE + """
SELECT bike_id AS id, count(DISTINCT poll_id)::BIGINT AS polls,
       CAST(min(polled_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_seen,
       CAST(max(polled_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen
FROM hit_ids WHERE bike_id IS NOT NULL GROUP BY bike_id
"""

NEW_BIKES_PER_POLL_SQL = _PAGES_CTE + """
, firsts AS (
  SELECT bike_id, arg_min(poll_id, (polled_at, poll_id)) AS first_poll FROM hit_ids
  WHERE bike_id IS NOT NULL GROUP BY bike_id
)
SELECT p.poll_id, CAST(json_array_length(p.body, '$.bikes') AS INTEGER) AS hits,
       (SELECT count(DISTINCT h.bike_id) FROM hit_ids h WHERE h.poll_id = p.poll_id)::BIGINT AS distinct_ids,
       (SELECT count(*) FROM firsts f WHERE f.first_poll = p.poll_id)::BIGINT AS new_ids
FROM pages p WHERE p.ok
"""

POLL_OUTCOMES_SQL = """
WITH p0 AS (
  SELECT poll_id, status, body, coalesce(json_valid(body), false) AS jv FROM search_polls
), p AS (
  SELECT poll_id,
         coalesce(status BETWEEN 200 AND 299, false)
           AND (CASE WHEN jv THEN coalesce(json_type(body, '$.bikes') = 'ARRAY', false) ELSE false END) AS ok,
         body
  FROM p0
), pages AS (
  SELECT poll_id, ok, CASE WHEN ok THEN CAST(json_array_length(body, '$.bikes') AS INTEGER) END AS hits FROM p
), d AS (SELECT DISTINCT * FROM detail_fetches),
per_poll AS (
  SELECT poll_id,
         count(DISTINCT CASE WHEN status BETWEEN 200 AND 299 THEN request_id END) AS fetched_ok,
         bool_or(status IS NULL OR status NOT BETWEEN 200 AND 299) AS bad
  FROM d GROUP BY poll_id
), positions AS (
  SELECT poll_id, pos, bool_or(coalesce(status BETWEEN 200 AND 299, false)) AS pos_ok FROM d GROUP BY poll_id, pos
), pc AS (
  SELECT x.poll_id, count(*) AS requested, count(*) FILTER (WHERE x.pos_ok) AS ok_positions
  FROM positions x JOIN pages g ON x.poll_id = g.poll_id
  WHERE x.pos >= 0 AND x.pos < g.hits GROUP BY x.poll_id
)
SELECT g.poll_id,
       CASE WHEN NOT g.ok THEN 'search_failed'
            WHEN g.hits = 0 THEN 'search_empty'
            WHEN coalesce(pc.requested, 0) < g.hits OR coalesce(pp.bad, false) THEN 'detail_failed'
            ELSE 'ok' END AS outcome,
       g.hits,
       coalesce(pp.fetched_ok, 0)::BIGINT AS fetched_ok,
       coalesce(g.hits - coalesce(pc.ok_positions, 0), 0)::BIGINT AS failed
FROM pages g LEFT JOIN per_poll pp ON g.poll_id = pp.poll_id LEFT JOIN pc ON g.poll_id = pc.poll_id
"""

REFETCH_QUEUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM detail_fetches), j AS (
  SELECT bike_ref, request_id, requested_at, status,
         coalesce(status BETWEEN 200 AND 299 AND json_valid(body)
                  AND CASE WHEN json_valid(body) THEN json_type(body, '$.bike') = 'OBJECT'
                       AND json_type(body, '$.bike.id') IN ('BIGINT', 'UBIGINT') END, false) AS ok
  FROM d
), s AS (
  SELECT *, max(CASE WHEN ok THEN (requested_at, request_id) END) OVER (PARTITION BY bike_ref) AS success FROM j
)
SELECT bike_ref, arg_max(request_id, (requested_at, request_id)) AS request_id,
       CAST(max(requested_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS requested_at,
       arg_max({'s': status}, (requested_at, request_id)).s AS status, count(*)::BIGINT AS failures,
       CAST(max(success[1]) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_success_at
FROM s WHERE success IS NULL OR (requested_at, request_id) > success GROUP BY bike_ref
"""

FETCH_STATUS_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT request_id, requested_at, status FROM detail_fetches)
SELECT CAST(date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour,
       CASE WHEN status IS NULL THEN 'none' ELSE concat(left(CAST(status AS VARCHAR), 1), 'xx') END AS status_class,
       count(*)::BIGINT AS requests
FROM d GROUP BY 1, 2
"""

EDIT_CONFLICTS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, bike_id, field, new_value, requested_at FROM bike_edits)
SELECT bike_id, field, CAST(requested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS requested_at,
       count(DISTINCT edit_id)::BIGINT AS edits,
       (count(DISTINCT new_value) + max(CASE WHEN new_value IS NULL THEN 1 ELSE 0 END))::BIGINT AS values_seen
FROM e GROUP BY bike_id, field, requested_at
HAVING count(DISTINCT new_value) + max(CASE WHEN new_value IS NULL THEN 1 ELSE 0 END) >= 2
"""

POLL_REGISTRY_SQL = """
WITH p0 AS (
  SELECT poll_id, status, body, coalesce(json_valid(body), false) AS jv FROM search_polls
), ok AS (
  SELECT poll_id FROM p0
  WHERE coalesce(status BETWEEN 200 AND 299, false)
    AND (CASE WHEN jv THEN coalesce(json_type(body, '$.bikes') = 'ARRAY', false) ELSE false END)
), d AS (SELECT DISTINCT * FROM detail_fetches)
SELECT d.poll_id, d.pos, d.request_id, d.body AS value
FROM d JOIN ok ON d.poll_id = ok.poll_id WHERE d.status BETWEEN 200 AND 299
"""

REGISTRY_COVERAGE_DAILY_SQL = _PAGES_CTE + """
, listed AS (
  SELECT DISTINCT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, bike_id AS id FROM hit_ids WHERE bike_id IS NOT NULL
), f AS (SELECT ts, decode(value) AS s FROM bike_feed WHERE value IS NOT NULL),
published AS (
  SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(s->>'$.bike.id' AS BIGINT) AS id FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
), both_ AS (
  SELECT coalesce(l.day, p.day) AS day, l.id IS NOT NULL AS is_l, p.id IS NOT NULL AS is_p
  FROM listed l FULL OUTER JOIN published p ON l.day = p.day AND l.id = p.id
)
SELECT day, count(*) FILTER (WHERE is_l)::BIGINT AS listed, count(*) FILTER (WHERE is_p)::BIGINT AS published,
       count(*) FILTER (WHERE is_l AND is_p)::BIGINT AS listed_published,
       CASE WHEN count(*) FILTER (WHERE is_l) > 0
            THEN (count(*) FILTER (WHERE is_l AND is_p) / count(*) FILTER (WHERE is_l))::DOUBLE END AS coverage
FROM both_ GROUP BY day
"""

REGISTRY_TO_TABLES_SQL = POLL_REGISTRY_SQL.replace("SELECT d.poll_id", ", m AS (SELECT d.poll_id") + """)
, v AS (
  SELECT value AS s FROM m
  WHERE json_valid(value) AND json_type(value, '$.bike') = 'OBJECT' AND json_type(value, '$.bike.id') IN ('BIGINT', 'UBIGINT')
)
SELECT CAST(s->>'$.bike.id' AS BIGINT) AS id, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE json_type(s, '$.bike.stolen_record') = 'OBJECT')::BIGINT AS theft_records,
       coalesce(sum(len(list_filter(json_extract(s, '$.bike.public_images[*]'), lambda x: json_type(x) = 'OBJECT'))), 0)::BIGINT AS images,
       coalesce(sum(len(list_filter(json_extract(s, '$.bike.components[*]'), lambda x: json_type(x) = 'OBJECT'))), 0)::BIGINT AS components
FROM v GROUP BY 1
"""
