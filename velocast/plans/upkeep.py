"""Upkeep of the stored tables: compaction, removal of withdrawn bikes, repair of rejected messages.

Removal and repair work on versioned tables, so that each table changes as a whole and keeps its earlier
versions. Both finish with the table that tells them what to do: a run that failed half-way can be repeated.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.json import parse_single
from velocast.operators.compact import compact, read_compacted
from velocast.operators.decode import RECORD_KEY, decode_feed, stamp_batch
from velocast.operators.versions import VersionedTable
from velocast.plans.ingest import run_ingest
from velocast.session import scratch_dir
from velocast.sources import fs
from velocast.sources.tables import read_table
from velocast.streaming.ingest import BIKES_CARRY, TABLES, read_table_or_empty, tables_of

# The key of each table; the bikes table comes last, since the others follow from it.
KEYS = {"theft_records": "bike_id", "images": "bike_id", "components": "bike_id", "bikes": "id"}
REPAIRED_BATCH = -1


def versioned_tables(spark: SparkSession, base_dir: str) -> dict[str, VersionedTable]:
    """The tables of the ingest, each as version 0 of a new versioned table, which reads the stored files in place."""
    stored, root = run_ingest(spark, base_dir), scratch_dir(spark, "upkeep")
    tables = {}
    for name in TABLES:
        tables[name] = VersionedTable(spark, f"{root}/{name}", key=KEYS.get(name, "offset"))
        rows = read_table_or_empty(spark, stored, name)
        if fs.has_data_files(spark, f"{stored}/{name}"):
            tables[name].adopt(f"{stored}/{name}", rows.schema)
        else:
            tables[name].write(rows)
    return tables


def compact_bikes_table(spark: SparkSession, base_dir: str, rows_per_file: int = 100_000) -> DataFrame:
    """Rewrite the stored bikes table in few files, sorted by id; returns each id's rows and files."""
    batches, location = f"{run_ingest(spark, base_dir)}/bikes", scratch_dir(spark, "compacted")
    if not fs.has_data_files(spark, batches):
        return spark.createDataFrame([], "id bigint, rows bigint, files bigint")
    compact(spark, batches, location, "id", RECORD_KEY, rows_per_file)
    placed = read_compacted(spark, batches, location).select("id", F.input_file_name().alias("file"))
    per_file = placed.groupBy("id", "file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("id").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def withdrawn_bikes(bikes: DataFrame, fetches: DataFrame) -> DataFrame:
    """(id, requested_at) of stored bikes that the registry's last clear answer calls unknown.

    Clear answers are a success and 404. A message of the bike after that answer keeps it.
    """
    clear = fetches.where("status BETWEEN 200 AND 299 OR status = 404")
    last = clear.groupBy("bike_ref").agg(F.max(F.struct("requested_at", "request_id", "status")).alias("last"))
    gone = last.where("last.status = 404").select("bike_ref", "last.requested_at")
    seen = bikes.groupBy("id").agg(F.max("ts").alias("seen"))
    return seen.join(gone, F.col("id").cast("string") == F.col("bike_ref")).where("seen <= requested_at").select("id", "requested_at")


def remove_bikes(tables: dict[str, VersionedTable], ids: DataFrame) -> None:
    """Delete all rows of the given bikes from every table, as one version of each."""
    for name, key in KEYS.items():
        tables[name].delete(ids.select(F.col("id").alias(key)))


def remove_withdrawn_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete bikes that the registry no longer has from all tables; returns how many rows each has lost."""
    tables = versioned_tables(spark, base_dir)
    gone = withdrawn_bikes(tables["bikes"].snapshot(), read_table(spark, base_dir, "detail_fetches"))
    remove_bikes(tables, gone)
    for name, key in KEYS.items():
        count = "messages" if name == "bikes" else name
        deleted = tables[name].written("deleted", tables[name].last_version())
        if deleted is None:
            gone = gone.withColumn(count, F.lit(0).cast("long"))
        else:
            counts = deleted.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias(count))
            gone = gone.join(counts, "id", "left").fillna(0, [count])
    return gone.select("id", "requested_at", "messages", "theft_records", "images", "components")


def spelled_id(raw: Column) -> Column:
    """The bike id of a message that gives it as a string of digits; null if it is none or too large."""
    text = parse_single(raw, T.StructType.fromDDL("bike struct<id: string>")).getField("bike").getField("id")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def repair_rejects(tables: dict[str, VersionedTable]) -> None:
    """Move rejected messages whose only fault is an id sent as text into the tables they belong to."""
    rejects = tables["rejects"].snapshot().where("reason = 'no_entity'")
    faulty = rejects.select(*BIKES_CARRY, F.col("raw").cast("binary").alias("value"), spelled_id(F.col("raw")).alias("_id"))
    decoded = decode_feed(faulty.where("_id IS NOT NULL"), carry=[*BIKES_CARRY, "_id"])
    repaired = tables_of(decoded.withColumns({"id": F.col("_id"), "valid": F.lit(True)}).drop("_id"))
    now = datetime.now(timezone.utc)
    for name in KEYS:
        held = tables[name].snapshot().select(RECORD_KEY)
        rows = stamp_batch(repaired[name], REPAIRED_BATCH, now)
        tables[name].write(rows.join(held, RECORD_KEY, "left_anti"))
    tables["rejects"].delete(repaired["bikes"].select(RECORD_KEY))


def replay_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair what can be repaired of the rejected messages; returns what became of each."""
    tables = versioned_tables(spark, base_dir)
    repair_rejects(tables)
    stored = tables["bikes"].snapshot().select(*RECORD_KEY, "id")
    before = tables["rejects"].snapshot(0).select(*RECORD_KEY, "reason").join(stored, RECORD_KEY, "left")
    return before.select(*RECORD_KEY, "reason", F.col("id").isNotNull().alias("repaired"), "id")


# DuckDB SQL of the expected rows over the same tables, registered as views by table name.
_MESSAGES_CTE = """
WITH f AS (SELECT partition, "offset", ts, value, decode(value) AS s FROM bike_feed),
m AS (
  SELECT *, coalesce(json_valid(s), false) AS ok_json,
         CASE WHEN coalesce(json_valid(s), false) AND json_type(s, '$.bike') = 'OBJECT'
                   AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT') THEN true ELSE false END AS valid
  FROM f
),
v AS (SELECT *, CAST(s->>'$.bike.id' AS BIGINT) AS id FROM m WHERE valid)
"""

COMPACT_BIKES_TABLE_SQL = _MESSAGES_CTE + """
SELECT id, count(*)::BIGINT AS rows, 1::BIGINT AS files FROM v GROUP BY id
"""

REMOVE_WITHDRAWN_BIKES_SQL = _MESSAGES_CTE + """
, last AS (
  SELECT bike_ref, max(requested_at) AS requested_at, arg_max(status, (requested_at, request_id)) AS status
  FROM detail_fetches WHERE status BETWEEN 200 AND 299 OR status = 404 GROUP BY bike_ref
)
SELECT id, requested_at, count(*)::BIGINT AS messages,
       (count(*) FILTER (WHERE json_type(s, '$.bike.stolen_record') = 'OBJECT'))::BIGINT AS theft_records,
       coalesce(sum(json_array_length(s, '$.bike.public_images')), 0)::BIGINT AS images,
       coalesce(sum(json_array_length(s, '$.bike.components')), 0)::BIGINT AS components
FROM v JOIN last ON id::VARCHAR = bike_ref AND status = 404
GROUP BY id, requested_at HAVING max(ts) <= requested_at
"""

REPLAY_REJECTS_SQL = _MESSAGES_CTE + """
, r AS (
  SELECT partition, "offset", ok_json,
         CASE WHEN ok_json AND json_type(s, '$.bike.id') = 'VARCHAR' AND regexp_full_match(s->>'$.bike.id', '[0-9]+')
              THEN TRY_CAST(s->>'$.bike.id' AS BIGINT) END AS id
  FROM m WHERE NOT valid
)
SELECT partition::INTEGER AS partition, "offset"::BIGINT AS "offset",
       CASE WHEN ok_json THEN 'no_entity' ELSE 'malformed' END AS reason, id IS NOT NULL AS repaired, id
FROM r
"""
