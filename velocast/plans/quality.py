"""Schema validation jobs over the topic: key drift, type violations and the null profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velocast.operators import quality
from velocast.schemas import BIKE_FIELDS, BIKE_KEYS
from velocast.sources.tables import read_table


def _maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.with_bike_map(read_table(spark, base_dir, "bike_feed", ["value"]))


def schema_drift_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bike keys carried beyond the declared schema, and declared keys missing, with record counts."""
    return quality.schema_drift_keys(_maps(spark, base_dir))


def type_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared bike field, valid messages giving it a value of the wrong JSON type."""
    return quality.type_violations(_maps(spark, base_dir))


def field_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared bike field: missing, null, empty and present counts over valid messages."""
    return quality.field_null_profile(_maps(spark, base_dir))


def _valid_cte() -> str:
    return """
WITH f AS (SELECT decode(value) AS s FROM bike_feed WHERE value IS NOT NULL),
v AS (
  SELECT s FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
)
"""


def _drift_sql() -> str:
    known = ", ".join(f"'{k}'" for k in BIKE_KEYS)
    missing = "\nUNION ALL\n".join(
        f"SELECT '{k}' AS key_name, 'missing' AS kind, count(*)::BIGINT AS records FROM v "
        f"WHERE json_type(s, '$.bike.{k}') IS NULL HAVING count(*) > 0"
        for k in BIKE_KEYS
    )
    return _valid_cte() + f"""
, keys AS (SELECT unnest(json_keys(s, '$.bike')) AS key_name FROM v)
SELECT key_name, 'extra' AS kind, count(*)::BIGINT AS records FROM keys WHERE key_name NOT IN ({known}) GROUP BY key_name
UNION ALL
{missing}
"""


def _profile_sql() -> str:
    parts = []
    for k in BIKE_KEYS:
        t = f"json_type(s, '$.bike.{k}')"
        empty = (
            f"(({t} = 'VARCHAR' AND s->>'$.bike.{k}' = '') OR ({t} = 'ARRAY' AND json_array_length(s, '$.bike.{k}') = 0))"
        )
        parts.append(
            f"SELECT '{k}' AS field, count(*) FILTER (WHERE {t} IS NULL)::BIGINT AS missing, "
            f"count(*) FILTER (WHERE {t} = 'NULL')::BIGINT AS nulls, "
            f"count(*) FILTER (WHERE coalesce({empty}, false))::BIGINT AS empties, "
            f"count(*) FILTER (WHERE {t} IS NOT NULL AND {t} <> 'NULL' AND NOT coalesce({empty}, false))::BIGINT AS present FROM v"
        )
    return _valid_cte() + "\nUNION ALL\n".join(parts)


def _violations_sql() -> str:
    parts = []
    for k, dtype in BIKE_FIELDS:
        t = f"json_type(s, '$.bike.{k}')"
        if isinstance(dtype, T.LongType):
            fits = f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s->>'$.bike.{k}' AS BIGINT) IS NOT NULL)"
        elif isinstance(dtype, T.IntegerType):
            fits = f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s->>'$.bike.{k}' AS INTEGER) IS NOT NULL)"
        elif isinstance(dtype, T.BooleanType):
            fits = f"{t} = 'BOOLEAN'"
        elif isinstance(dtype, T.ArrayType):
            fits = f"{t} = 'ARRAY'"
        else:
            kinds = "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'" + (", 'OBJECT'" if k == "stolen_record" else "")
            fits = f"{t} IN ({kinds})"
        parts.append(
            f"SELECT '{k}' AS field, count(*)::BIGINT AS records FROM v "
            f"WHERE {t} IS NOT NULL AND {t} <> 'NULL' AND NOT {fits} HAVING count(*) > 0"
        )
    return _valid_cte() + "\nUNION ALL\n".join(parts)


# DuckDB SQL of the expected rows over the same tables, registered as views by table name.
SCHEMA_DRIFT_KEYS_SQL = _drift_sql()
FIELD_NULL_PROFILE_SQL = _profile_sql()
TYPE_VIOLATIONS_SQL = _violations_sql()
