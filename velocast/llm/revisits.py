"""Resolve not-modified revisits of a web archive to the responses that they confirm.

A crawler that is told "not modified" stores a revisit record without a body. The
body is that of the latest earlier full response for the same address, found by an
as-of join. The join follows a global order of address and time in ranges, so an
address with very many captures spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.url_rules import host_of
from velocast.session import checkpoint_root

# A "not modified" answer may update these headers of the stored response.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """The address without scheme, `www.`, default port, fragment and trailing slash, host lower-cased."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), r"/$", "")
    return F.when(url.contains("://"), F.concat(host, rest)).otherwise(url)


def _header(headers: str, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name)), F.lit(0))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the body and headers of the response it confirms.

    `captures` has record_id, url, captured_at, kind (`response` or `revisit`), status,
    headers (map of text) and body. Returns for each revisit record_id, url, captured_at,
    response_id, outcome, headers and body. Only responses with status 200 count. The
    outcome is `resolved`; `changed` when both sides name an ETag, or else a
    Last-Modified time, and these differ; or `missing` without an earlier response.
    The last two have no body and keep their own headers. Of captures at the same
    moment the response comes first, then the smaller record_id. Revisits without a url or
    time are missing; record_id must name one response.
    """
    checkpoint_root(captures.sparkSession)
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = captures.where(full | (F.col("kind") == "revisit")).select(
        canonical_url(F.col("url")).alias("address"), "captured_at", (F.col("kind") == "revisit").alias("revisit"), "record_id"
    )
    order = ["captured_at", "revisit", "record_id"]
    placed = rows.repartitionByRange("address", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    response = F.when(~F.col("revisit"), F.col("record_id"))
    inside = Window.partitionBy("address", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # The last response of every address in each range, carried on to the ranges after it.
    ends = placed.groupBy("address", "part").agg(F.max_by(response, F.when(~F.col("revisit"), F.struct(*order))).alias("end"))
    earlier = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("address", "part", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    found = placed.withColumn("own", F.last(response, ignorenulls=True).over(inside)).where("revisit")
    found = found.join(ends, ["address", "part"]).select(
        "record_id", F.when(F.col("captured_at").isNotNull(), F.coalesce("own", "carried")).alias("response_id")
    )

    revisits = captures.where("kind = 'revisit'").select("record_id", "url", "captured_at", F.col("headers").alias("new"))
    responses = captures.where(full).select(F.col("record_id").alias("response_id"), F.col("headers").alias("old"), "body")
    joined = revisits.join(found.distinct(), "record_id", "left").join(responses, "response_id", "left")
    tags = [F.regexp_replace(_header(h, "etag"), "^W/", "") for h in ("new", "old")]
    times = [_header(h, "last-modified") for h in ("new", "old")]
    differ = F.coalesce(tags[0] != tags[1], times[0] != times[1], F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(differ, "changed").otherwise("resolved")
    fresh = F.map_filter(F.coalesce("new", F.create_map().cast("map<string,string>")), lambda k, v: F.lower(k).isin(UPDATED))
    names = F.transform(F.map_keys(fresh), lambda k: F.lower(k))
    kept = F.map_filter(F.coalesce("old", F.create_map().cast("map<string,string>")), lambda k, v: ~F.array_contains(names, F.lower(k)))
    good = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(F.col("outcome") != "missing", F.col("response_id")).alias("response_id"),
        "outcome", F.when(good, F.map_concat(kept, fresh)).otherwise(F.col("new")).alias("headers"), F.when(good, F.col("body")).alias("body"),
    )
