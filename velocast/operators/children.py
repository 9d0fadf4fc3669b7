"""Child tables of a bike message: theft record, public images and components.

Each child table is flat and linked to its message by `partition`, `offset`
and `bike_id`; array children also carry `pos`, the 0-based element position.
A message without a theft record, or with a null or empty array, simply has
no child rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.json import JSON_OPTIONS, json_object_text
from velocast.operators.decode import containers_among, strict_field
from velocast.schemas import COMPONENT_FIELDS, IMAGE_FIELDS, THEFT_FIELDS, struct_of

KEY: tuple[str, ...] = ("partition", "offset")


def _typed_fields(parsed: str, doc: str, schema: T.StructType, carry: Sequence[str], df: DataFrame) -> DataFrame:
    """The fields of a parsed child; string fields read an object or array as null."""
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    staged = df.withColumn("_ctr", containers_among(F.col(parsed), F.col(doc), strings, "$"))
    cols = [
        strict_field(F.col(parsed), f.name, F.col("_ctr")).alias(f.name) if f.name in strings
        else F.col(parsed).getField(f.name).alias(f.name)
        for f in schema.fields
    ]
    return staged.select(*carry, *cols)


def extract_theft_records(
    bikes: DataFrame, carry: Sequence[str] = KEY, schema: T.StructType | None = None
) -> DataFrame:
    """One flat row per message whose `stolen_record` is a JSON object."""
    schema = schema or struct_of(THEFT_FIELDS)
    rec = F.from_json(F.col("stolen_record"), schema, JSON_OPTIONS)
    parsed = bikes.where(json_object_text(F.col("stolen_record"))).select(
        *carry, F.col("id").alias("bike_id"), F.col("stolen_record").alias("_doc"), rec.alias("_r")
    )
    return _typed_fields("_r", "_doc", schema, [*carry, "bike_id"], parsed)


def extract_array_children(
    bikes: DataFrame, array_col: str, schema: T.StructType, carry: Sequence[str] = KEY
) -> DataFrame:
    """One row per array element that is a JSON object, typed by `schema`."""
    exploded = bikes.select(
        *carry, F.col("id").alias("bike_id"), F.posexplode(array_col).alias("pos", "_e")
    ).where(json_object_text(F.col("_e")))
    parsed = exploded.select(*carry, "bike_id", "pos", "_e", F.from_json("_e", schema, JSON_OPTIONS).alias("_c"))
    return _typed_fields("_c", "_e", schema, [*carry, "bike_id", "pos"], parsed)


def extract_images(bikes: DataFrame, carry: Sequence[str] = KEY) -> DataFrame:
    return extract_array_children(bikes, "public_images", struct_of(IMAGE_FIELDS), carry)


def extract_components(bikes: DataFrame, carry: Sequence[str] = KEY) -> DataFrame:
    return extract_array_children(bikes, "components", struct_of(COMPONENT_FIELDS), carry)
