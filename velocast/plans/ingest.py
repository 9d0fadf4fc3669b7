"""Jobs of the ingest: decode, backfill, streaming ingest, child tables, rejects, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.json import payload_text, record_reason
from velocast.functions.time import utc_date
from velocast.operators import documents
from velocast.operators.decode import decode_feed, decode_messages as decode_all
from velocast.operators.reports import grouped_report
from velocast.plans.common import built_once, feed, feed_location
from velocast.schemas import BIKE_FIELDS, COMPONENT_FIELDS, IMAGE_FIELDS, NESTED_BIKE_SCHEMA, SCALAR_BIKE_KEYS, THEFT_FIELDS
from velocast.session import scratch_dir
from velocast.sources.topic import topic_batch
from velocast.streaming.ingest import FIGURES, TABLES, backfill_batch, catch_up, read_table_or_empty

BIKE_TABLE_COLUMNS = ["partition", "offset", *SCALAR_BIKE_KEYS]
INGEST_COLUMNS = {
    "bikes": [*BIKE_TABLE_COLUMNS, "batch_id", "loaded_at"],
    "theft_records": [
        "partition", "offset", "bike_id", "date_stolen", "location", "latitude", "longitude",
        "theft_description", "locking_description", "lock_defeat_description",
        "police_report_number", "police_report_department", "created_at", "create_open311", "id",
    ],
    "images": ["partition", "offset", "bike_id", "pos", "name", "full", "large", "medium", "thumb", "id"],
    "components": [
        "partition", "offset", "bike_id", "pos", "id", "description", "serial_number", "component_type",
        "component_group", "rear", "front", "manufacturer_name", "model_name", "year",
    ],
    "rejects": ["partition", "offset", "reason", "raw"],
    FIGURES: ["batch_id", "partition", "first_offset", "last_offset", "records", "valid", "malformed", "no_entity"],
}


def run_ingest(spark: SparkSession, base_dir: str, tables=TABLES, **source_options) -> str:
    """Ingest the whole topic into a fresh location; returns that location.

    The stored tables are built once per application and input: the jobs that
    read them share one ingest run.
    """

    def build() -> str:
        root = scratch_dir(spark, "ingest")
        catch_up(
            spark, feed_location(base_dir), f"{root}/tables", f"{root}/checkpoint", tables=tables, **source_options
        )
        return f"{root}/tables"

    kind = f"ingest:{','.join(tables)}:{sorted(source_options.items())}"
    return built_once(spark, kind, base_dir, ["bike_feed"], build)


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record decoded into the 42 declared bike columns, bad records giving nulls."""
    return decode_all(feed(spark, base_dir))


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All valid bike messages with every key they carry, stored once per application and input."""

    def build() -> str:
        location = scratch_dir(spark, "documents")
        documents.stored(feed(spark, base_dir)).write.parquet(location)
        return location

    return spark.read.parquet(built_once(spark, "documents", base_dir, ["bike_feed"], build))


def typed_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid message as one row with its theft record, images and components as typed nested values."""
    fields = [documents.typed(F.col("bike"), f.dataType, f"$.{f.name}").alias(f.name) for f in NESTED_BIKE_SCHEMA["bike"].dataType]
    return stored_documents(spark, base_dir).select("partition", "offset", *fields)


def bikes_by_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and bikes per registry of origin, a field that the bikes table doesn't have."""
    name = documents.typed(F.col("bike"), T.StringType(), "$.registry_name").alias("registry_name")
    per_bike = stored_documents(spark, base_dir).groupBy(name, "id").agg(F.count(F.lit(1)).alias("n"))
    return per_bike.groupBy("registry_name").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("bikes"))


def ingest_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    out = run_ingest(spark, base_dir)
    return read_table_or_empty(spark, out, table).select(*INGEST_COLUMNS[table])


def ingest_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic into the bikes table (one row per valid message, with load stamps)."""
    return ingest_table(spark, base_dir, "bikes")


def ingest_theft_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_table(spark, base_dir, "theft_records")


def ingest_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_table(spark, base_dir, "images")


def ingest_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_table(spark, base_dir, "components")


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_table(spark, base_dir, "rejects")


def ingest_batch_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every micro-batch of the ingest read from each topic partition, and how much of it was valid.

    The figures come from the decoded records that the micro-batch writes to the other tables.
    """
    out = run_ingest(spark, base_dir, (*TABLES, FIGURES))
    return read_table_or_empty(spark, out, FIGURES).select(*INGEST_COLUMNS[FIGURES])


def backfill_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch backfill of all five tables; returns the bikes rows without load stamps."""
    out = scratch_dir(spark, "backfill")
    backfill_batch(topic_batch(spark, feed_location(base_dir)), out)
    return read_table_or_empty(spark, out, "bikes").select(*BIKE_TABLE_COLUMNS)


def bike_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total messages and messages per cycle type and per model year, from the stored bikes table."""
    stored = read_table_or_empty(spark, run_ingest(spark, base_dir), "bikes")
    return grouped_report(stored, ["type_of_cycle", "year"])


def partition_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and offsets missing from it."""
    df = spark.read.parquet(feed_location(base_dir)).select("partition", "offset")
    agg = df.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
    )
    return agg.select(
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing"),
    )


def rejects_by_reason_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per UTC day of record time and reason."""
    decoded = decode_feed(feed(spark, base_dir), keep=["id"], carry=("ts",))
    rejected = decoded.where(~F.col("valid")).select(
        utc_date(F.col("ts")).alias("day"),
        record_reason(F.col("value"), payload_text(F.col("value"))).alias("reason"),
    )
    return rejected.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejects"))


# DuckDB SQL of the expected rows over the same tables, registered as views by table name.
PARTITION_OFFSET_RANGES_SQL = """
SELECT partition::INTEGER AS partition, count(*)::BIGINT AS records,
       min("offset")::BIGINT AS min_offset, max("offset")::BIGINT AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing
FROM bike_feed GROUP BY partition
"""

REJECTS_BY_REASON_DAILY_SQL = """
WITH f AS (
  SELECT ts, value, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS s FROM bike_feed
), c AS (
  SELECT ts, value, s,
         coalesce(json_valid(s), false) AS ok_json,
         CASE WHEN coalesce(json_valid(s), false) AND json_type(s, '$.bike') = 'OBJECT'
                   AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT') THEN true ELSE false END AS valid
  FROM f
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN value IS NULL OR trim(s) = '' OR NOT ok_json THEN 'malformed' ELSE 'no_entity' END AS reason,
       count(*)::BIGINT AS rejects
FROM c WHERE NOT valid GROUP BY 1, 2
"""

BIKE_REPORT_SQL = """
WITH v AS (
  SELECT decode(value) AS s FROM bike_feed
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value), '$.bike') = 'OBJECT'
    AND json_type(decode(value), '$.bike.id') IN ('BIGINT', 'UBIGINT')
), b AS (
  SELECT CASE WHEN json_type(s, '$.bike.type_of_cycle') = 'VARCHAR' THEN s->>'$.bike.type_of_cycle' END AS type_of_cycle,
         CASE WHEN json_type(s, '$.bike.year') IN ('BIGINT', 'UBIGINT') THEN CAST(s->>'$.bike.year' AS INTEGER) END AS year
  FROM v
)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*)::BIGINT AS records FROM b
UNION ALL
SELECT 'type_of_cycle', type_of_cycle, count(*)::BIGINT FROM b GROUP BY type_of_cycle
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), count(*)::BIGINT FROM b GROUP BY year
"""


def _typed_json(doc: str, path: str, name: str, dtype, text_from_scalars: bool = False) -> str:
    """A DuckDB expression reading one JSON value with the decoder's typing rules."""
    t = f"json_type({doc}, '{path}')"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({doc}->>'{path}' AS BIGINT) END AS {name}"
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({doc}->>'{path}' AS INTEGER) END AS {name}"
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({doc}->>'{path}' AS BOOLEAN) END AS {name}"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST({doc}->>'{path}' AS DOUBLE) END AS {name}"
    if isinstance(dtype, T.ArrayType):
        inner = "FLOAT" if isinstance(dtype.elementType, T.FloatType) else "VARCHAR"
        return f"CASE WHEN {t} = 'ARRAY' THEN CAST(json_extract({doc}, '{path}') AS {inner}[]) END AS {name}"
    if text_from_scalars:
        return (
            f"CASE WHEN {t} = 'VARCHAR' THEN {doc}->>'{path}' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract({doc}, '{path}') AS VARCHAR) END AS {name}"
        )
    return f"CASE WHEN {t} = 'VARCHAR' THEN {doc}->>'{path}' END AS {name}"


_VALID_MESSAGES_CTE = """
WITH f AS (SELECT partition, "offset", decode(value) AS s FROM bike_feed WHERE value IS NOT NULL),
v AS (
  SELECT partition::INTEGER AS partition, "offset"::BIGINT AS "offset", s, CAST(s->>'$.bike.id' AS BIGINT) AS bike_id
  FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
)
"""


def _bike_scalar_sql() -> str:
    cols = ",\n  ".join(_typed_json("s", f"$.bike.{n}", n, t) for n, t in BIKE_FIELDS if n in SCALAR_BIKE_KEYS)
    return _VALID_MESSAGES_CTE + f"SELECT partition, \"offset\",\n  {cols}\nFROM v"


def _children_sql(array_key: str, fields, text_fields=()) -> str:
    cols = ",\n  ".join(_typed_json("e", f"$.{n}", n, t, n in text_fields) for n, t in fields)
    return _VALID_MESSAGES_CTE + f"""
, el AS (
  SELECT partition, "offset", bike_id, CAST(i AS INTEGER) AS pos,
         json_extract(s, concat('$.bike.{array_key}[', i, ']')) AS e
  FROM v, range(CAST(CASE WHEN json_type(s, '$.bike.{array_key}') = 'ARRAY'
                          THEN json_array_length(s, '$.bike.{array_key}') ELSE 0 END AS BIGINT)) AS r(i)
)
SELECT partition, "offset", bike_id, pos,
  {cols}
FROM el WHERE json_type(e) = 'OBJECT'
"""


def _theft_sql() -> str:
    cols = ",\n  ".join(_typed_json("s", f"$.bike.stolen_record.{n}", n, t) for n, t in THEFT_FIELDS)
    return _VALID_MESSAGES_CTE + f"""
SELECT partition, "offset", bike_id,
  {cols}
FROM v WHERE json_type(s, '$.bike.stolen_record') = 'OBJECT'
"""


def _images_sql() -> str:
    return _children_sql("public_images", IMAGE_FIELDS)


def _components_sql() -> str:
    return _children_sql("components", COMPONENT_FIELDS, ("serial_number", "rear", "front"))


# DuckDB SQL of the expected rows for the stored tables, built from the declared schemas.
BACKFILL_BIKES_SQL = _bike_scalar_sql()
INGEST_THEFT_RECORDS_SQL = _theft_sql()
INGEST_IMAGES_SQL = _images_sql()
INGEST_COMPONENTS_SQL = _components_sql()

INGEST_REJECTS_SQL = """
WITH f AS (
  SELECT partition, "offset", value, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS s FROM bike_feed
), c AS (
  SELECT partition, "offset", value, s, coalesce(json_valid(s), false) AS ok_json,
         CASE WHEN coalesce(json_valid(s), false) AND json_type(s, '$.bike') = 'OBJECT'
                   AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT') THEN true ELSE false END AS valid
  FROM f
)
SELECT partition::INTEGER AS partition, "offset"::BIGINT AS "offset",
       CASE WHEN value IS NULL OR trim(s) = '' OR NOT ok_json THEN 'malformed' ELSE 'no_entity' END AS reason,
       s AS raw
FROM c WHERE NOT valid
"""

BIKES_BY_REGISTRY_SQL = """
WITH f AS (SELECT decode(value) AS s FROM bike_feed WHERE value IS NOT NULL),
v AS (
  SELECT s FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
)
SELECT s->>'$.bike.registry_name' AS registry_name, count(*)::BIGINT AS messages,
       count(DISTINCT CAST(s->>'$.bike.id' AS BIGINT))::BIGINT AS bikes
FROM v GROUP BY 1
"""
