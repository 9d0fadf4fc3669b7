"""Bike messages kept whole as VARIANT, so that a field can be read later although no ingest has declared it.

`stored` keeps each valid message's bike object with all its keys. `typed` reads any part of it by a Spark
type, under the same rules as the flat decode: a value whose JSON type doesn't fit gives null. An object that
repeats a key has no VARIANT unless the session sets `spark.sql.variant.allowDuplicateKeys`; its message is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.json import in_array, payload_text


def bike_document(value: Column) -> Column:
    """The bike object of a message as VARIANT; null unless the message is exactly one JSON value."""
    values = F.try_parse_json(F.when(F.is_valid_utf8(value), in_array(payload_text(value))))

    def bike(parsed: Column) -> Column:
        found = F.try_variant_get(parsed, "$[0].bike", "variant")
        single = F.try_variant_get(parsed, "$[1]", "variant").isNull()
        return F.when(single & F.schema_of_variant(found).startswith("OBJECT"), found)

    # The lambda names the parsed text, so that it is not parsed again for each use.
    return F.get(F.transform(F.array(values), bike), F.lit(0))


def typed(document: Column, dtype: T.DataType, path: str = "$") -> Column:
    """The value at `path` of a VARIANT as `dtype`, which may nest structs and arrays.

    Text columns take strings, numbers and booleans, all others only their own JSON type. Array
    elements keep their positions; one that doesn't fit is null.
    """
    if isinstance(dtype, T.ArrayType):
        return F.transform(F.try_variant_get(document, path, "array<variant>"), lambda e: typed(e, dtype.elementType))
    kind = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    if isinstance(dtype, T.StructType):
        fields = [typed(document, f.dataType, f"{path}.{f.name}").alias(f.name) for f in dtype.fields]
        return F.when(kind.startswith("OBJECT"), F.struct(*fields))
    container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    if isinstance(dtype, T.StringType):
        fits = ~container
    elif isinstance(dtype, T.BooleanType):
        fits = kind == "BOOLEAN"
    elif isinstance(dtype, T.IntegralType):
        fits = kind == "BIGINT"
    else:
        fits = ~container & ~kind.isin("STRING", "BOOLEAN")
    return F.when(fits, F.try_variant_get(document, path, dtype.simpleString()))


def stored(feed: DataFrame, carry: Sequence[str] = ("partition", "offset", "ts")) -> DataFrame:
    """Valid bike messages: the carried columns, the bike's `id` and its whole object in `bike`."""
    # The one-row generator keeps the filter from parsing each message a second time.
    parsed = feed.select(*carry, F.inline(F.array(F.struct(bike_document(F.col("value")).alias("bike")))))
    return parsed.withColumn("id", typed(F.col("bike"), T.LongType(), "$.id")).where("id IS NOT NULL").select(*carry, "id", "bike")
