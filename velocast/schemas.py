"""Declared schemas of the registry feed.

Every schema is fixed and hand-written; nothing is inferred from the data.
All fields are nullable, and JSON decoding follows Spark's permissive rules:
a missing key, a JSON null or a value of a non-fitting JSON type gives null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 keys of a bike object, in declared order, with their column types.
BIKE_FIELDS: list[tuple[str, T.DataType]] = [
    ("date_stolen", T.LongType()),
    ("description", T.StringType()),
    ("frame_colors", T.ArrayType(T.StringType())),
    ("frame_model", T.StringType()),
    ("id", T.LongType()),
    ("is_stock_img", T.BooleanType()),
    ("large_img", T.StringType()),
    ("location_found", T.BooleanType()),
    ("manufacturer_name", T.StringType()),
    ("external_id", T.LongType()),
    ("registry_url", T.StringType()),
    ("serial", T.StringType()),
    ("status", T.StringType()),
    ("stolen", T.BooleanType()),
    ("stolen_coordinates", T.ArrayType(T.FloatType())),
    ("stolen_location", T.StringType()),
    ("thumb", T.StringType()),
    ("title", T.StringType()),
    ("url", T.StringType()),
    ("year", T.IntegerType()),
    ("registration_created_at", T.LongType()),
    ("registration_updated_at", T.LongType()),
    ("api_url", T.StringType()),
    ("manufacturer_id", T.LongType()),
    ("paint_description", T.StringType()),
    ("name", T.StringType()),
    ("frame_size", T.StringType()),
    ("rear_tire_narrow", T.BooleanType()),
    ("front_tire_narrow", T.BooleanType()),
    ("type_of_cycle", T.StringType()),
    ("test_bike", T.BooleanType()),
    ("rear_wheel_size_iso_bsd", T.StringType()),
    ("front_wheel_size_iso_bsd", T.StringType()),
    ("handlebar_type_slug", T.StringType()),
    ("frame_material_slug", T.StringType()),
    ("front_gear_type_slug", T.StringType()),
    ("rear_gear_type_slug", T.StringType()),
    ("extra_registration_number", T.StringType()),
    ("additional_registration", T.StringType()),
    ("stolen_record", T.StringType()),
    ("public_images", T.ArrayType(T.StringType())),
    ("components", T.ArrayType(T.StringType())),
]

BIKE_KEYS: list[str] = [name for name, _ in BIKE_FIELDS]

# Keys holding nested objects as JSON text; the rest are the bikes-table columns.
NESTED_BIKE_KEYS: list[str] = ["stolen_record", "public_images", "components"]
SCALAR_BIKE_KEYS: list[str] = [k for k in BIKE_KEYS if k not in NESTED_BIKE_KEYS]

# A key bikes sometimes carry that the declared schema leaves out: the flat decode
# drops it, the nested reading keeps it, and schema checks report it as extra.
UNDECLARED_BIKE_KEYS: list[str] = ["registry_name"]

# The 12 keys of a theft record, in declared order.
THEFT_FIELDS: list[tuple[str, T.DataType]] = [
    ("date_stolen", T.LongType()),
    ("location", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("theft_description", T.StringType()),
    ("locking_description", T.StringType()),
    ("lock_defeat_description", T.StringType()),
    ("police_report_number", T.StringType()),
    ("police_report_department", T.StringType()),
    ("created_at", T.LongType()),
    ("create_open311", T.BooleanType()),
    ("id", T.LongType()),
]

# The 6 keys of a public image, in declared order.
IMAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("name", T.StringType()),
    ("full", T.StringType()),
    ("large", T.StringType()),
    ("medium", T.StringType()),
    ("thumb", T.StringType()),
    ("id", T.LongType()),
]

# The 10 keys of a component, in declared order; serial_number is text.
COMPONENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("description", T.StringType()),
    ("serial_number", T.StringType()),
    ("component_type", T.StringType()),
    ("component_group", T.StringType()),
    ("rear", T.StringType()),
    ("front", T.StringType()),
    ("manufacturer_name", T.StringType()),
    ("model_name", T.StringType()),
    ("year", T.IntegerType()),
]

# Fields of the bikes table that a conditional update may set.
EDITABLE_FIELDS: list[str] = [
    "frame_model",
    "frame_size",
    "paint_description",
    "serial",
    "status",
    "name",
    "description",
    "year",
    "stolen",
]

# Raw topic record as a topic source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)

# The same with the headers of each message.
TOPIC_HEADERS = T.StructType(
    [*TOPIC_RECORD.fields, T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))]
)


def struct_of(fields: list[tuple[str, T.DataType]], keep: list[str] | None = None) -> T.StructType:
    """A StructType of the given fields, optionally narrowed to `keep` (declared order kept).

    Narrowing matters for speed: the JSON reader converts only the fields it is asked for.
    """
    wanted = set(keep) if keep is not None else None
    return T.StructType(
        [T.StructField(n, t, True) for n, t in fields if wanted is None or n in wanted]
    )


def bike_schema(keep: list[str] | None = None) -> T.StructType:
    return struct_of(BIKE_FIELDS, keep)


def envelope_schema(keep: list[str] | None = None) -> T.StructType:
    """The detail response `{"bike": {...}}` with the bike parsed to columns."""
    return T.StructType([T.StructField("bike", bike_schema(keep), True)])


# The fully typed reading of a detail response: the envelope holds one bike
# object whose theft record, images (with `medium`) and components (with a
# text serial number) are structs, and `registry_name` is kept.
NESTED_BIKE_SCHEMA = T.StructType(
    [
        T.StructField(
            "bike",
            T.StructType(
                [
                    T.StructField(n, t, True)
                    for n, t in BIKE_FIELDS
                    if n not in NESTED_BIKE_KEYS
                ]
                + [
                    *[T.StructField(k, T.StringType(), True) for k in UNDECLARED_BIKE_KEYS],
                    T.StructField("stolen_record", struct_of(THEFT_FIELDS), True),
                    T.StructField("public_images", T.ArrayType(struct_of(IMAGE_FIELDS)), True),
                    T.StructField("components", T.ArrayType(struct_of(COMPONENT_FIELDS)), True),
                ]
            ),
            True,
        )
    ]
)
