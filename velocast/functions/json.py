"""JSON helpers: payload text, validity and reject reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single quotes and no NaN/Infinity tokens, which the
# permissive defaults of Spark's JSON reader would otherwise accept.
JSON_OPTIONS: dict[str, str] = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def payload_text(value: Column | str) -> Column:
    """Message value (binary) as text; bytes are kept as they are."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def in_array(text: Column) -> Column:
    """The text as the only element of a JSON array.

    JSON parsers stop after the first complete value. Inside an array, anything that
    follows makes the array malformed or gives it a second element.
    """
    return F.concat(F.lit("["), text, F.lit("]"))


def parse_single(text: Column, schema: T.DataType) -> Column:
    """`text` parsed by `schema` if it is exactly one JSON value, else null; one parse."""
    values = F.from_json(in_array(text), T.ArrayType(schema), JSON_OPTIONS)
    # The lambda names the parsed array, so that it is not parsed again for its size.
    single = F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0))))
    return F.get(single, F.lit(0))


def is_json_text(text: Column) -> Column:
    """True when `text` is one JSON value (surrounding white space allowed)."""
    values = F.try_variant_get(F.try_parse_json(in_array(text)), "$", "array<variant>")
    return F.coalesce(F.size(values) == 1, F.lit(False))


def json_object_text(text: Column) -> Column:
    """True when the JSON text of a value (see `element_texts`) is that of an object."""
    return text.startswith("{")


def has_brace_strings(doc: Column) -> Column:
    """True when some JSON string in `doc` may start with a brace, which is rare; costs no parse."""
    return doc.contains('"{') | doc.contains('"\\u007')


def element_texts(elements: Column, doc: Column, path: str, brace_strings: Column | None = None) -> Column:
    """The JSON texts of an array's elements, as the reader found them at `path` of `doc`.

    The reader gives an object and a string with the same characters the same text. If there may be such
    strings, the array is read again as VARIANT, so that a string keeps its quotes. `brace_strings` is
    `has_brace_strings(doc)`, where a caller already has it.
    """
    values = F.try_variant_get(F.try_parse_json(doc), path, "array<variant>")
    texts = F.transform(values, lambda v: F.when(F.schema_of_variant(v) != "VOID", F.to_json(v)))
    return F.when(has_brace_strings(doc) if brace_strings is None else brace_strings, F.coalesce(texts, elements)).otherwise(elements)


def record_reason(value: Column, text: Column) -> Column:
    """Why a record that is not a usable bike message is rejected.

    `malformed`: the value is null, empty, not UTF-8 or not JSON text;
    `no_entity`: valid JSON without a bike object carrying an integer id.
    The JSON check only runs for rejected rows, since `when` evaluates lazily.
    """
    return (
        F.when(value.isNull(), F.lit("malformed"))
        .when(~F.is_valid_utf8(value), F.lit("malformed"))
        .when(~is_json_text(text), F.lit("malformed"))
        .otherwise(F.lit("no_entity"))
    )
