"""Decoding topic records into bike rows.

A topic record carries one detail response `{"bike": {...}}` as UTF-8 bytes.
It is *valid* when the bytes are UTF-8 and parse to a JSON object whose key
`bike` holds an object whose `id` is a JSON integer. Every other record is
rejected with a reason instead of being stored as a row of nulls.

The bytes are parsed once per record with Spark's JSON reader. Callers that
need only some fields pass `keep`, which narrows the parse schema: the reader
still tokenises the whole text but converts only the requested fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.json import element_texts, has_brace_strings, parse_single, payload_text, record_reason
from velocast.operators.documents import bike_document, typed
from velocast.schemas import BIKE_FIELDS, BIKE_KEYS, NESTED_BIKE_SCHEMA, SCALAR_BIKE_KEYS, envelope_schema

RECORD_KEY: list[str] = ["partition", "offset"]

# String fields whose JSON value must be a string, number or boolean; stolen_record
# is the one string field meant to hold an object (as its JSON text).
STRICT_TEXT_KEYS: frozenset[str] = frozenset(
    n for n, t in BIKE_FIELDS if isinstance(t, T.StringType) and n != "stolen_record"
)
DEFAULT_CARRY: tuple[str, ...] = ("partition", "offset", "ts")


def _fields(keep: Sequence[str] | None) -> list[str]:
    if keep is None:
        return list(BIKE_KEYS)
    wanted = {"id", *keep}
    return [k for k in BIKE_KEYS if k in wanted]


def parse_envelope(value: Column, keep: Sequence[str] | None = None) -> Column:
    """The parsed `{"bike": {...}}` struct of a binary message value; null for text with trailing text."""
    return parse_single(payload_text(value), envelope_schema(_fields(keep)))


def containers_among(parsed: Column, doc: Column, fields: Sequence[str], path: str) -> Column:
    """Names of string `fields` whose JSON value is an object or an array (null when there are none).

    Spark's reader renders an object or array found in a string field as its
    JSON text, which starts with a brace or bracket. Only fields whose text
    starts so (rarely any) are looked up again: `doc`, the JSON text at `path`,
    is read as VARIANT to tell a container from a string that merely starts
    with a brace. Ordinary records pay for a few prefix tests only.
    """
    looks = F.filter(
        F.array(*[F.when(parsed.getField(f).startswith("{") | parsed.getField(f).startswith("["), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    obj = F.try_variant_get(F.try_parse_json(doc), path, "map<string,variant>")

    def is_container(name: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(obj, name))
        return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))

    return F.when(F.size(looks) > 0, F.filter(looks, is_container))


def strict_field(parsed: Column, name: str, containers: Column) -> Column:
    """A parsed string field, null when its JSON value was an object or an array."""
    return F.when(F.array_contains(containers, F.lit(name)), F.lit(None).cast("string")).otherwise(
        parsed.getField(name)
    )


def _bike_field(bike: Column, name: str) -> Column:
    doc = payload_text(F.col("value"))
    if name in ("public_images", "components"):
        return element_texts(bike.getField(name), doc, f"$.bike.{name}", F.col("_brace")).alias(name)
    if name == "stolen_record":
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(doc), f"$.bike.{name}", "variant"))
        string = F.col("_brace") & (kind == "STRING")
        return F.when(~F.coalesce(string, F.lit(False)), bike.getField(name)).alias(name)
    if name in STRICT_TEXT_KEYS:
        return strict_field(bike, name, F.col("_ctr")).alias(name)
    return bike.getField(name).alias(name)


def _stage(feed: DataFrame, fields: list[str], carry: Sequence[str], value_col: str) -> DataFrame:
    staged = feed.select(
        *carry, F.col(value_col).alias("value"), parse_envelope(F.col(value_col), fields).alias("_env")
    )
    strict = [f for f in fields if f in STRICT_TEXT_KEYS]
    doc = payload_text(F.col("value"))
    containers = containers_among(F.col("_env.bike"), doc, strict, "$.bike")
    # The search goes through the whole text, so it is done once for all fields that need it.
    return staged.select(*carry, "value", "_env", containers.alias("_ctr"), has_brace_strings(doc).alias("_brace"))


def _valid_condition() -> Column:
    return (
        F.col("value").isNotNull()
        & F.coalesce(F.is_valid_utf8("value"), F.lit(False))
        & F.col("_env.bike").getField("id").isNotNull()
    )


def decode_feed(
    feed: DataFrame,
    keep: Sequence[str] | None = None,
    carry: Sequence[str] = DEFAULT_CARRY,
    value_col: str = "value",
) -> DataFrame:
    """One row per record: the carried columns, `valid`, the raw `value` and the bike fields.

    Bike fields are null when the value is not JSON or has no bike object; a
    bike whose id is not an integer keeps its other fields (and is not valid).

    The columns come out of a one-row `inline` generator. A later filter on
    them cannot be pushed below it, so the JSON text is parsed exactly once
    per record instead of once in the filter and again in the projection.
    """
    fields = _fields(keep)
    bike = F.col("_env.bike")
    row = F.struct(
        _valid_condition().alias("valid"),
        F.col("value").alias("value"),
        *[_bike_field(bike, n) for n in fields],
    )
    return _stage(feed, fields, carry, value_col).select(*carry, F.inline(F.array(row)))


def valid_bikes(
    feed: DataFrame,
    keep: Sequence[str] | None = None,
    carry: Sequence[str] = DEFAULT_CARRY,
    value_col: str = "value",
) -> DataFrame:
    """Decoded valid bike messages only, repeats included (one row per message).

    Invalid records produce no row from the generator, which filters them
    without evaluating the parse a second time.
    """
    fields = _fields(keep)
    bike = F.col("_env.bike")
    row = F.struct(*[_bike_field(bike, n) for n in fields])
    return _stage(feed, fields, carry, value_col).select(
        *carry, F.inline(F.when(_valid_condition(), F.array(row)))
    )


def decode_messages(feed: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The 42 declared bike columns for every record, whatever its content."""
    return decode_feed(feed, None, carry).drop("valid", "value")


def rejects_of(decoded: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Records of a decoded frame that are not usable bike messages, with reason and raw text."""
    value = F.col("value")
    text = payload_text(value)
    return decoded.where(~F.col("valid")).select(
        *carry,
        record_reason(value, text).alias("reason"),
        F.make_valid_utf8(text).alias("raw"),
    )


def bikes_of(decoded: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Rows of the bikes table: record key plus every scalar bike key, in declared order."""
    present = set(decoded.columns)
    return decoded.where("valid").select(*carry, *[k for k in SCALAR_BIKE_KEYS if k in present])


def stamp_batch(df: DataFrame, batch_id: int, loaded_at) -> DataFrame:
    """Add the micro-batch id and one load time shared by every table of the batch."""
    return df.withColumns(
        {
            "batch_id": F.lit(int(batch_id)).cast("long"),
            "loaded_at": F.lit(loaded_at).cast("timestamp"),
        }
    )


def decode_nested(feed: DataFrame, carry: Sequence[str] = ("partition", "offset"), value_col: str = "value") -> DataFrame:
    """Decode each record into one nested bike struct: typed theft record, images and components.

    This is the fully typed reading of a message (with `registry_name` and an
    image's `medium` kept); the flat decode keeps nested values as JSON text.
    """
    document = F.inline(F.array(F.struct(bike_document(F.col(value_col)).alias("_bike"))))
    return feed.select(*carry, document).select(*carry, typed(F.col("_bike"), NESTED_BIKE_SCHEMA["bike"].dataType).alias("bike"))


def filter_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Every row whose `key` equals `value`; a null value matches nothing."""
    return df.where(F.col(key) == F.lit(value))
