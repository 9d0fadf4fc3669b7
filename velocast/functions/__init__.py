"""Column expressions shared by the operators. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from velocast.functions.json import (
    JSON_OPTIONS,
    is_json_text,
    json_object_text,
    parse_single,
    payload_text,
    record_reason,
)
from velocast.functions.text import (
    is_2xx,
    normalize_serial,
    status_class,
    strip_ws,
)
from velocast.functions.time import (
    epoch_month,
    utc_date,
    utc_hour,
)
from velocast.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
