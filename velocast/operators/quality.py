"""Schema checks of bike messages: extra and missing keys, wrong JSON types, null profile.

The typed decoder cannot tell a missing key from a JSON null, nor a wrong
type from a null, so these checks parse the message into Spark's VARIANT
type, which keeps every JSON value with its type. The bike object becomes a
`map<string, variant>`; each declared key is then looked up and classified.
All counts are plain aggregates over one pass of the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.json import in_array
from velocast.schemas import BIKE_FIELDS, BIKE_KEYS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def bike_map(value: Column) -> Column:
    """The bike object of a message as map<string, variant>; null unless it is an object."""
    raw = value.cast("string")
    values = F.try_parse_json(F.when(F.is_valid_utf8(value), in_array(raw)))
    second = F.try_variant_get(values, "$[1]", "variant")
    return F.when(second.isNull(), F.try_variant_get(values, "$[0].bike", "map<string,variant>"))


def once(df: DataFrame, *cols: Column) -> DataFrame:
    """Project `cols` through a one-row generator so each is evaluated once per row.

    Without it the optimizer may inline an expensive expression (a JSON parse)
    into every place that reads it, including lambdas run once per element.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def json_kind(v: Column, t: Column | None = None) -> Column:
    """JSON type of a variant value: null, object, array, string, boolean, integer or number.

    `t` is the value's `schema_of_variant`, when already computed.
    """
    t = F.schema_of_variant(v) if t is None else t
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "BIGINT", F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def with_bike_map(feed: DataFrame) -> DataFrame:
    """Valid records only, with `_bike` holding the bike object as a map."""
    m = once(feed, bike_map(F.col("value")).alias("_bike"))
    id_kind = json_kind(F.try_element_at(F.col("_bike"), F.lit("id")))
    return once(m, F.col("_bike"), id_kind.alias("_id_kind")).where(F.col("_id_kind") == "integer").drop("_id_kind")


def _kind_lists() -> dict[str, list[str]]:
    groups: dict[str, list[str]] = {"int": [], "bigint": [], "boolean": [], "array": [], "string": []}
    for name, dtype in BIKE_FIELDS:
        if isinstance(dtype, T.IntegerType):
            groups["int"].append(name)
        elif isinstance(dtype, T.LongType):
            groups["bigint"].append(name)
        elif isinstance(dtype, T.BooleanType):
            groups["boolean"].append(name)
        elif isinstance(dtype, T.ArrayType):
            groups["array"].append(name)
        else:
            groups["string"].append(name)
    return groups


def declared_values(maps: DataFrame) -> DataFrame:
    """One row per (valid record, declared key): field, present flag, value and its JSON kind."""
    declared = F.array(*[F.lit(k) for k in BIKE_KEYS])
    per_key = F.transform(
        declared,
        lambda k: F.struct(
            k.alias("field"),
            F.map_contains_key(F.col("_bike"), k).alias("has"),
            F.try_element_at(F.col("_bike"), k).alias("v"),
        ),
    )
    rows = maps.select(F.inline(per_key))
    typed = once(rows, F.col("field"), F.col("has"), F.col("v"), F.schema_of_variant(F.col("v")).alias("_t"))
    return typed.withColumn("kind", json_kind(F.col("v"), F.col("_t"))).drop("_t")


def fits_column(field: Column, kind: Column, value: Column) -> Column:
    """Whether a present, non-null value has a JSON type that fits its declared column."""
    g = _kind_lists()
    as_long = F.try_variant_get(value, "$", "bigint")
    return (
        F.when(field.isin(*g["int"]), (kind == "integer") & as_long.between(INT_MIN, INT_MAX))
        .when(field.isin(*g["bigint"]), kind == "integer")
        .when(field.isin(*g["boolean"]), kind == "boolean")
        .when(field.isin(*g["array"]), kind == "array")
        .when(field == "stolen_record", kind.isin("string", "integer", "number", "boolean", "object"))
        .otherwise(kind.isin("string", "integer", "number", "boolean"))
    )


def type_violations(maps: DataFrame) -> DataFrame:
    """Per declared field with any, the number of records whose value has a non-fitting JSON type."""
    vals = declared_values(maps)
    bad = F.col("has") & (F.col("kind") != "null") & ~fits_column(F.col("field"), F.col("kind"), F.col("v"))
    counts = vals.groupBy("field").agg(F.count_if(bad).cast("long").alias("records"))
    return counts.where(F.col("records") > 0)


def field_null_profile(maps: DataFrame) -> DataFrame:
    """Per declared field: missing keys, JSON nulls, empty strings or arrays, and present values."""
    vals = declared_values(maps)
    kind, value = F.col("kind"), F.col("v")
    empty = ((kind == "string") & (F.try_variant_get(value, "$", "string") == "")) | (
        (kind == "array") & (F.size(F.try_variant_get(value, "$", "array<variant>")) == 0)
    )
    missing = ~F.col("has")
    nulls = F.col("has") & (kind == "null")
    empties = F.col("has") & F.coalesce(empty, F.lit(False))
    present = F.col("has") & (kind != "null") & ~F.coalesce(empty, F.lit(False))
    return vals.groupBy("field").agg(
        F.count_if(missing).cast("long").alias("missing"),
        F.count_if(nulls).cast("long").alias("nulls"),
        F.count_if(empties).cast("long").alias("empties"),
        F.count_if(present).cast("long").alias("present"),
    )


def schema_drift_keys(maps: DataFrame) -> DataFrame:
    """Keys beyond the 42 declared ones (kind extra, `registry_name` included) and declared keys absent (kind missing).

    Each record contributes only its own differences to the declared key set,
    computed with two set differences, so one pass and one small grouping suffice.
    """
    declared = F.array(*[F.lit(k) for k in BIKE_KEYS])
    keys = F.map_keys(F.col("_bike"))
    diffs = F.concat(
        F.transform(F.array_except(keys, declared), lambda k: F.struct(k.alias("key_name"), F.lit("extra").alias("kind"))),
        F.transform(F.array_except(declared, keys), lambda k: F.struct(k.alias("key_name"), F.lit("missing").alias("kind"))),
    )
    found = maps.select(F.inline(diffs))
    return found.groupBy("key_name", "kind").agg(F.count(F.lit(1)).cast("long").alias("records"))
