"""Reports over the current state of each bike and over its versions.

Every job decodes only the fields it needs from the topic records, reduces
repeated messages with one aggregation per bike (see `operators.state`) and
then aggregates the per-bike rows. Parameters that default to a value derived
from the data are resolved with a one-row query first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.geo import grid_cell, haversine_km
from velocast.functions.json import JSON_OPTIONS, json_object_text
from velocast.functions.text import normalize_serial, strip_ws
from velocast.functions.time import epoch_month, utc_date
from velocast.operators.children import extract_components
from velocast.operators.decode import filter_by_key
from velocast.operators.graph import connected_components
from velocast.operators.reports import approx_quantiles, top_k
from velocast.operators.state import consecutive_versions, distinct_versions, latest_order, latest_state
from velocast.plans.common import bikes
from velocast.schemas import THEFT_FIELDS, struct_of
from velocast.session import checkpoint_root

LATEST_FIELDS = [
    "registration_updated_at", "date_stolen", "stolen", "status", "type_of_cycle",
    "year", "serial", "manufacturer_name", "frame_model",
]


def _latest(spark: SparkSession, base_dir: str, fields: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    keep = list(dict.fromkeys(["registration_updated_at", *fields]))
    return latest_state(bikes(spark, base_dir, keep), fields, extra=extra)


def _kept(state: DataFrame) -> DataFrame:
    """The same rows, stored, for a job that reads them twice: to find a default and to use it."""
    checkpoint_root(state.sparkSession)
    return state.checkpoint()


def _theft(col: str = "stolen_record", keep: list[str] | None = None) -> Column:
    """The theft record object of a bike, parsed; null unless it is a JSON object."""
    rec = F.from_json(F.col(col), struct_of(THEFT_FIELDS, keep), JSON_OPTIONS)
    return F.when(json_object_text(F.col(col)), rec)


def latest_bike_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest record per bike id, with its key fields."""
    return _latest(spark, base_dir, LATEST_FIELDS).select("id", "partition", "offset", *LATEST_FIELDS)


def distinct_bike_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (id, registration_updated_at) with its first arrival and copy count."""
    b = bikes(spark, base_dir, ["registration_updated_at"])
    return distinct_versions(b).select(
        "id", "registration_updated_at", "partition", "offset", "ts", F.col("copies").cast("long")
    )


def distinct_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, distinct bikes and bikes currently stolen, in one pass."""
    per_bike = _latest(spark, base_dir, ["stolen"], extra={"_copies": F.count(F.lit(1))})
    return per_bike.agg(
        F.sum("_copies").cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("bikes"),
        F.count_if(F.col("stolen")).cast("long").alias("stolen_now"),
    )


def stolen_by_type_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currently stolen bikes per cycle type, each bike counted once."""
    cur = _latest(spark, base_dir, ["stolen", "type_of_cycle"]).where(F.col("stolen"))
    return cur.groupBy("type_of_cycle").agg(F.count(F.lit(1)).alias("bikes"))


def thefts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes per UTC month of theft (date_stolen of the newest record)."""
    cur = _latest(spark, base_dir, ["date_stolen"])
    return cur.groupBy(epoch_month(F.col("date_stolen")).alias("month")).agg(F.count(F.lit(1)).alias("bikes"))


def top_theft_locations(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k theft locations with the most currently stolen bikes."""
    cur = _latest(spark, base_dir, ["stolen", "stolen_location"]).where(F.col("stolen"))
    loc = cur.select(strip_ws(F.col("stolen_location")).alias("location")).where(
        F.col("location").isNotNull() & (F.col("location") != "")
    )
    counts = loc.groupBy("location").agg(F.count(F.lit(1)).alias("bikes"))
    return top_k(counts, [F.desc("bikes"), F.asc("location")], k).select(
        F.col("rank").cast("int"), "location", "bikes"
    )


def top_stolen_manufacturers(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k manufacturers with the most currently stolen bikes, names matched case-blind."""
    cur = _latest(spark, base_dir, ["stolen", "manufacturer_name"]).where(F.col("stolen"))
    names = cur.select(F.lower(strip_ws(F.col("manufacturer_name"))).alias("manufacturer")).where(
        F.col("manufacturer").isNotNull() & (F.col("manufacturer") != "")
    )
    counts = names.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("bikes"))
    return top_k(counts, [F.desc("bikes"), F.asc("manufacturer")], k).select(
        F.col("rank").cast("int"), "manufacturer", "bikes"
    )


def stale_bikes(spark: SparkSession, base_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Bikes still reported stolen that no message has mentioned since `cutoff`.

    By default the cut-off is 30 days before the newest valid message.
    """
    messages = bikes(spark, base_dir, ["stolen", "status", "registration_updated_at"])
    state = messages.groupBy("id").agg(
        F.max_by(F.struct("registration_updated_at", "status", "stolen"), latest_order()).alias("s"),
        F.max("ts").alias("last_message_at"),
    )
    if cutoff is None:
        state = _kept(state)
        newest = state.agg(F.unix_micros(F.max("last_message_at")).alias("at")).first()["at"]
        cutoff = F.timestamp_micros(F.lit(newest).cast("long") - 30 * 86_400_000_000)
    else:
        cutoff = F.lit(cutoff)
    return state.where(F.col("s.stolen") & (F.col("last_message_at") < cutoff)).select(
        "id", "last_message_at", "s.registration_updated_at", "s.status"
    )


def open_thefts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes reported stolen at the end of each UTC day, and how many cases opened and closed that day.

    Messages are first reduced to the newest of each bike and day, so a window over a bike
    holds no more rows than there are days.
    """
    messages = bikes(spark, base_dir, ["registration_updated_at", "stolen"])
    state = F.struct(latest_order().alias("order"), F.coalesce("stolen", F.lit(False)).alias("stolen"))
    daily = messages.groupBy("id", utc_date(F.col("ts")).alias("day")).agg(F.max(state).alias("s"))
    bike = Window.partitionBy("id").orderBy("day")
    now = F.max("s").over(bike.rowsBetween(Window.unboundedPreceding, Window.currentRow)).getField("stolen")
    known = daily.select("id", "day", now.alias("open"))
    changes = known.withColumn("was_open", F.lag("open", 1, False).over(bike))
    days = changes.groupBy("day").agg(
        F.count_if(F.expr("open AND NOT was_open")).alias("opened"), F.count_if(F.expr("was_open AND NOT open")).alias("closed")
    )
    total = F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("day"))  # one row per day
    return days.select("day", total.alias("open_bikes"), "opened", "closed")


DAY_SECONDS = 86_400


def recovery_time_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of stolen bikes still missing by days since the theft (a Kaplan-Meier estimate).

    A bike counts from the day it is first reported stolen until it is reported recovered. One that never is
    counts until the newest message, and is then neither missing for good nor recovered.
    """
    checkpoint_root(spark)
    at = F.struct("ts", "partition", "offset")
    messages = bikes(spark, base_dir, ["stolen", "date_stolen"])
    messages = messages.select("id", "stolen", "date_stolen", "ts", at.alias("at")).checkpoint()
    newest = messages.agg(F.max("ts")).first()[0]
    reported = messages.where("stolen AND date_stolen IS NOT NULL").groupBy("id")
    entries = reported.agg(F.min(F.struct("at", "date_stolen")).alias("entry")).select("id", "entry.*")
    returns = messages.where("NOT stolen").select("id", F.col("at").alias("back"))
    recoveries = returns.join(entries, "id").where("back > at").groupBy("id").agg(F.min("back.ts").alias("back"))

    def day(ts: Column) -> Column:
        seconds = F.unix_seconds(ts) - F.col("date_stolen")
        return ((seconds - F.pmod(seconds, F.lit(DAY_SECONDS))) / DAY_SECONDS).cast("long")

    spans = entries.join(recoveries, "id", "left").select(
        day(F.col("at.ts")).alias("entry"), day(F.coalesce("back", F.lit(newest))).alias("exit"), F.col("back").isNotNull().alias("found")
    )
    steps = F.array(
        F.struct(F.col("entry").alias("day"), F.lit(1).alias("enters"), F.lit(0).alias("leaves"), F.lit(0).alias("found")),
        F.struct(F.col("exit").alias("day"), F.lit(0).alias("enters"), F.lit(1).alias("leaves"), F.col("found").cast("int").alias("found")),
    )
    days = spans.select(F.inline(steps)).groupBy("day").agg(
        F.sum("enters").alias("enters"), F.sum("leaves").alias("leaves"), F.sum("found").alias("recovered")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    at_risk = F.sum("enters").over(so_far) - F.sum("leaves").over(so_far) + F.col("leaves")
    curve = days.select("day", at_risk.alias("at_risk"), "recovered").where("recovered > 0")
    return curve.withColumn("still_missing", F.product(1 - F.col("recovered") / F.col("at_risk")).over(so_far))


def recovered_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes once reported stolen whose newest record says they are not stolen."""
    cur = _latest(
        spark,
        base_dir,
        ["stolen", "status", "registration_updated_at"],
        extra={
            "_was_stolen": F.bool_or(F.coalesce(F.col("stolen"), F.lit(False))),
            "stolen_update": F.max(F.when(F.col("stolen"), F.col("registration_updated_at"))),
        },
    )
    return cur.where((F.col("stolen") == F.lit(False)) & F.col("_was_stolen")).select(
        "id", "status", "stolen_update", F.col("registration_updated_at").alias("recovered_update")
    )


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of each bike."""
    pairs = consecutive_versions(bikes(spark, base_dir, ["registration_updated_at", "status"]), ["status"])
    changed = pairs.where(~F.col("old_status").eqNullSafe(F.col("new_status")))
    return changed.groupBy(F.col("old_status").alias("from_status"), F.col("new_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


CHANGE_LOG_FIELDS = ["status", "stolen", "serial", "frame_model", "frame_size", "description"]


def field_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that changed between consecutive versions of each bike, old and new value as text."""
    fields = CHANGE_LOG_FIELDS
    pairs = consecutive_versions(bikes(spark, base_dir, ["registration_updated_at", *fields]), fields)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"old_{f}").cast("string").alias("old_value"),
                F.col(f"new_{f}").cast("string").alias("new_value"),
                (~F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))).alias("changed"),
            )
            for f in fields
        ]
    )
    log = pairs.select("id", "registration_updated_at", F.inline(entries))
    return log.where("changed").drop("changed")


def _serial_default(latest: DataFrame) -> str | None:
    """The normalised serial held by the most ids (ties to the smallest value)."""
    counts = latest.where(F.col("serial_norm").isNotNull()).groupBy("serial_norm").agg(F.count(F.lit(1)).alias("n"))
    row = counts.orderBy(F.desc("n"), F.asc("serial_norm")).limit(1).collect()
    return row[0]["serial_norm"] if row else None


def find_by_serial(spark: SparkSession, base_dir: str, s: str | None = None) -> DataFrame:
    """Bikes whose newest serial matches `s`, ignoring case and white space."""
    cur = _latest(spark, base_dir, ["serial"]).select(
        "id", "serial", normalize_serial(F.col("serial")).alias("serial_norm")
    )
    if s is None:
        cur = _kept(cur)
        target = _serial_default(cur)
    else:
        target = spark.range(1).select(normalize_serial(F.lit(s)).alias("t")).first()["t"]
    return cur.where(F.col("serial_norm") == F.lit(target)).select("id", "serial")


def shared_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised serials carried by the newest record of two or more bikes."""
    cur = _latest(spark, base_dir, ["serial"]).select("id", normalize_serial(F.col("serial")).alias("serial_norm"))
    groups = cur.where(F.col("serial_norm").isNotNull()).groupBy("serial_norm").agg(
        F.count(F.lit(1)).alias("bikes"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return groups.where(F.col("bikes") >= 2).select("serial_norm", F.col("bikes").cast("long"), "ids")


def bike_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes linked transitively through shared frame or component serial numbers."""
    cur = _latest(spark, base_dir, ["serial", "components"])
    frame = cur.select("id", normalize_serial(F.col("serial")).alias("key"))
    comps = extract_components(cur.select("partition", "offset", "id", "components"))
    comp = comps.select(F.col("bike_id").alias("id"), normalize_serial(F.col("serial_number")).alias("key"))
    edges = frame.unionByName(comp)
    return connected_components(edges, "id", "key")


def component_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components per component type over the newest record of each bike."""
    cur = _latest(spark, base_dir, ["components"])
    comps = extract_components(cur.select("partition", "offset", "id", "components"))
    return comps.groupBy("component_type").agg(
        F.count(F.lit(1)).alias("components"), F.count_distinct("bike_id").alias("bikes")
    )


def _theft_points(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _latest(spark, base_dir, ["stolen", "stolen_record"])
    t = _theft(keep=["latitude", "longitude"])
    return cur.select("id", "stolen", t.getField("latitude").alias("lat"), t.getField("longitude").alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def thefts_near_point(
    spark: SparkSession,
    base_dir: str,
    lat0: float | None = None,
    lon0: float | None = None,
    radius_km: float = 25.0,
) -> DataFrame:
    """Currently stolen bikes within `radius_km` of a point, with the haversine distance."""
    pts = _theft_points(spark, base_dir)
    if lat0 is None or lon0 is None:
        pts = _kept(pts)
        first = pts.orderBy("id").limit(1).collect()
        if not first:
            return spark.createDataFrame([], "id bigint, distance_km double")
        lat0, lon0 = first[0]["lat"], first[0]["lon"]
    dist = haversine_km(F.col("lat"), F.col("lon"), F.lit(float(lat0)), F.lit(float(lon0)))
    return (
        pts.where(F.col("stolen"))
        .select("id", dist.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(float(radius_km)))
    )


def theft_grid_counts(spark: SparkSession, base_dir: str, cells_per_degree: int = 10) -> DataFrame:
    """Currently stolen bikes per grid cell of theft coordinates (0.1 degree by default)."""
    pts = _theft_points(spark, base_dir).where(F.col("stolen"))
    return pts.groupBy(
        grid_cell(F.col("lat"), cells_per_degree).alias("cell_y"),
        grid_cell(F.col("lon"), cells_per_degree).alias("cell_x"),
    ).agg(F.count(F.lit(1)).alias("bikes"))


def police_report_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of theft: thefts, thefts with a police report number, and their share."""
    cur = _latest(spark, base_dir, ["stolen_record"])
    t = _theft(keep=["date_stolen", "police_report_number"])
    rows = cur.select(t.alias("t")).where(F.col("t").isNotNull())
    prn = strip_ws(F.col("t.police_report_number"))
    agg = rows.groupBy(epoch_month(F.col("t.date_stolen")).alias("month")).agg(
        F.count(F.lit(1)).alias("thefts"),
        F.count_if(prn.isNotNull() & (prn != "")).alias("reported"),
    )
    return agg.select("month", "thefts", "reported", (F.col("reported") / F.col("thefts")).cast("double").alias("share"))


def report_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the delay between a theft and its registry report."""
    cur = _latest(spark, base_dir, ["stolen_record"])
    t = _theft(keep=["date_stolen", "created_at"])
    delays = cur.select((t.getField("created_at") - t.getField("date_stolen")).alias("delay_s"))
    return approx_quantiles(delays, "delay_s", [0.5, 0.9, 0.99], "delay_s").select(
        "q", F.col("delay_s").cast("long"), "n"
    )


def approx_distinct_bikes_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of record time: exact valid messages and an estimate of distinct bikes."""
    b = bikes(spark, base_dir, ["id"])
    agg = b.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("id", rsd).alias("_approx")
    )
    return agg.select("day", "records", F.least(F.col("_approx"), F.col("records")).cast("long").alias("approx_bikes"))


def _most_common_id(b: DataFrame) -> int | None:
    counts = b.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    row = counts.orderBy(F.desc("n"), F.asc("id")).limit(1).collect()
    return row[0]["id"] if row else None


def bike_rows_for_id(spark: SparkSession, base_dir: str, bike_id: int | None = None) -> DataFrame:
    """Every stored message of one bike id (default: the id with the most messages)."""
    b = bikes(spark, base_dir, ["registration_updated_at", "status", "stolen", "frame_model"])
    if bike_id is None:
        bike_id = _most_common_id(b)
    return filter_by_key(b, "id", F.lit(bike_id).cast(T.LongType())).select(
        "partition", "offset", "id", "registration_updated_at", "status", "stolen", "frame_model"
    )


# DuckDB SQL of the expected rows over the same tables, registered as views by table name.
# Valid messages with typed fields (a value of another JSON type reads as null),
# then the latest state per bike id.
_VALID_LATEST_CTE = """
WITH f AS (
  SELECT partition, "offset", ts, decode(value) AS s FROM bike_feed WHERE value IS NOT NULL
), v AS (
  SELECT partition, "offset", ts, s FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
), b AS (
  SELECT partition, "offset", ts,
    CAST(s->>'$.bike.id' AS BIGINT) AS id,
    CASE WHEN json_type(s, '$.bike.registration_updated_at') IN ('BIGINT', 'UBIGINT') THEN CAST(s->>'$.bike.registration_updated_at' AS BIGINT) END AS registration_updated_at,
    CASE WHEN json_type(s, '$.bike.date_stolen') IN ('BIGINT', 'UBIGINT') THEN CAST(s->>'$.bike.date_stolen' AS BIGINT) END AS date_stolen,
    CASE WHEN json_type(s, '$.bike.stolen') = 'BOOLEAN' THEN CAST(s->>'$.bike.stolen' AS BOOLEAN) END AS stolen,
    CASE WHEN json_type(s, '$.bike.status') = 'VARCHAR' THEN s->>'$.bike.status' END AS status,
    CASE WHEN json_type(s, '$.bike.type_of_cycle') = 'VARCHAR' THEN s->>'$.bike.type_of_cycle' END AS type_of_cycle,
    CASE WHEN json_type(s, '$.bike.year') IN ('BIGINT', 'UBIGINT') THEN CAST(s->>'$.bike.year' AS INTEGER) END AS year,
    CASE WHEN json_type(s, '$.bike.serial') = 'VARCHAR' THEN s->>'$.bike.serial' END AS serial,
    CASE WHEN json_type(s, '$.bike.manufacturer_name') = 'VARCHAR' THEN s->>'$.bike.manufacturer_name' END AS manufacturer_name,
    CASE WHEN json_type(s, '$.bike.frame_model') = 'VARCHAR' THEN s->>'$.bike.frame_model' END AS frame_model,
    CASE WHEN json_type(s, '$.bike.stolen_location') = 'VARCHAR' THEN s->>'$.bike.stolen_location' END AS stolen_location,
    CASE WHEN json_type(s, '$.bike.description') = 'VARCHAR' THEN s->>'$.bike.description' END AS description,
    CASE WHEN json_type(s, '$.bike.frame_size') = 'VARCHAR' THEN s->>'$.bike.frame_size' END AS frame_size,
    CASE WHEN json_type(s, '$.bike.stolen_record') = 'OBJECT' THEN json_extract(s, '$.bike.stolen_record') END AS sr,
    CASE WHEN json_type(s, '$.bike.components') = 'ARRAY' THEN json_extract(s, '$.bike.components') END AS comps
  FROM v
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY registration_updated_at DESC NULLS LAST, ts DESC, partition DESC, "offset" DESC) AS rn
  FROM b
), latest AS (SELECT * FROM ranked WHERE rn = 1)
"""

LATEST_BIKE_STATE_SQL = _VALID_LATEST_CTE + """
SELECT id, partition::INTEGER AS partition, "offset"::BIGINT AS "offset", registration_updated_at, date_stolen, stolen,
       status, type_of_cycle, year, serial, manufacturer_name, frame_model
FROM latest
"""

DISTINCT_BIKES_SQL = _VALID_LATEST_CTE + """
SELECT (SELECT count(*) FROM b)::BIGINT AS records, count(*)::BIGINT AS bikes,
       count(*) FILTER (WHERE stolen)::BIGINT AS stolen_now
FROM latest
"""

STOLEN_BY_TYPE_CURRENT_SQL = _VALID_LATEST_CTE + """
SELECT type_of_cycle, count(*)::BIGINT AS bikes FROM latest WHERE stolen GROUP BY type_of_cycle
"""

THEFTS_BY_MONTH_SQL = _VALID_LATEST_CTE + """
SELECT strftime(make_timestamp(date_stolen * 1000000), '%Y-%m') AS month, count(*)::BIGINT AS bikes
FROM latest GROUP BY 1
"""

TOP_THEFT_LOCATIONS_SQL = _VALID_LATEST_CTE + """
, loc AS (
  SELECT regexp_replace(stolen_location, '^\\s+|\\s+$', '', 'g') AS location FROM latest WHERE stolen
), counts AS (
  SELECT location, count(*)::BIGINT AS bikes FROM loc WHERE location IS NOT NULL AND location <> '' GROUP BY location
)
SELECT CAST(row_number() OVER (ORDER BY bikes DESC, location ASC) AS INTEGER) AS rank, location, bikes
FROM counts ORDER BY bikes DESC, location ASC LIMIT 20
"""

OPEN_THEFTS_DAILY_SQL = _VALID_LATEST_CTE + """
, days AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM b),
ends AS (
  SELECT d.day, b.id, arg_max(coalesce(b.stolen, false),
           (b.registration_updated_at IS NOT NULL, coalesce(b.registration_updated_at, 0), b.ts, b.partition, b."offset")) AS is_open
  FROM days d JOIN b ON CAST(b.ts AT TIME ZONE 'UTC' AS DATE) <= d.day GROUP BY d.day, b.id
), steps AS (
  SELECT day, is_open, coalesce(lag(is_open) OVER (PARTITION BY id ORDER BY day), false) AS was_open FROM ends
)
SELECT day, count(*) FILTER (WHERE is_open)::BIGINT AS open_bikes,
       count(*) FILTER (WHERE is_open AND NOT was_open)::BIGINT AS opened,
       count(*) FILTER (WHERE was_open AND NOT is_open)::BIGINT AS closed
FROM steps GROUP BY day
"""

RECOVERY_TIME_CURVE_SQL = """
WITH v AS (
  SELECT CAST(s->>'$.bike.id' AS BIGINT) AS id, ts, (ts, partition, "offset") AS pos,
    CASE WHEN json_type(s, '$.bike.stolen') = 'BOOLEAN' THEN CAST(s->>'$.bike.stolen' AS BOOLEAN) END AS stolen,
    CASE WHEN json_type(s, '$.bike.date_stolen') IN ('BIGINT', 'UBIGINT') THEN CAST(s->>'$.bike.date_stolen' AS BIGINT) END AS theft
  FROM (SELECT *, decode(value) AS s FROM bike_feed WHERE value IS NOT NULL)
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
), e AS (
  SELECT id, min(pos) AS pos, arg_min(theft, pos) AS theft, arg_min(ts, pos) AS ts
  FROM v WHERE stolen AND theft IS NOT NULL GROUP BY id
), r AS (
  SELECT e.id, min(v.ts) AS back FROM e JOIN v ON v.id = e.id AND NOT v.stolen AND v.pos > e.pos GROUP BY e.id
), spans AS (
  SELECT floor((epoch(e.ts) - theft) / 86400)::BIGINT AS first_day, back IS NOT NULL AS found,
         floor((epoch(coalesce(back, (SELECT max(ts) FROM v))) - theft) / 86400)::BIGINT AS last_day
  FROM e LEFT JOIN r ON e.id = r.id
), days AS (
  SELECT d.day, count(*) AS at_risk, count(*) FILTER (WHERE found AND last_day = d.day) AS recovered
  FROM (SELECT DISTINCT last_day AS day FROM spans WHERE found) d JOIN spans ON d.day BETWEEN first_day AND last_day
  GROUP BY d.day
)
SELECT day, at_risk::BIGINT AS at_risk, recovered::BIGINT AS recovered,
       product(1 - recovered / at_risk) OVER (ORDER BY day) AS still_missing
FROM days
"""

RECOVERED_BIKES_SQL = _VALID_LATEST_CTE + """
, hist AS (
  SELECT id, bool_or(coalesce(stolen, false)) AS was_stolen,
         max(CASE WHEN stolen THEN registration_updated_at END) AS stolen_update
  FROM b GROUP BY id
)
SELECT l.id, l.status, h.stolen_update, l.registration_updated_at AS recovered_update
FROM latest l JOIN hist h ON l.id = h.id
WHERE l.stolen = false AND h.was_stolen
"""

DISTINCT_BIKE_VERSIONS_SQL = _VALID_LATEST_CTE + """
, g AS (
  SELECT id, registration_updated_at, partition, "offset", ts,
         row_number() OVER (PARTITION BY id, registration_updated_at ORDER BY ts, partition, "offset") AS rk,
         count(*) OVER (PARTITION BY id, registration_updated_at) AS copies
  FROM b
)
SELECT id, registration_updated_at, partition::INTEGER AS partition, "offset"::BIGINT AS "offset",
       CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, copies::BIGINT AS copies
FROM g WHERE rk = 1
"""

STATUS_TRANSITIONS_SQL = _VALID_LATEST_CTE + """
, ver AS (
  SELECT id, registration_updated_at, status,
         row_number() OVER (PARTITION BY id, registration_updated_at ORDER BY ts, partition, "offset") AS rk
  FROM b WHERE registration_updated_at IS NOT NULL
), seq AS (
  SELECT id, status, lag(status) OVER (PARTITION BY id ORDER BY registration_updated_at) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY registration_updated_at) AS n
  FROM ver WHERE rk = 1
)
SELECT prev AS from_status, status AS to_status, count(*)::BIGINT AS transitions
FROM seq WHERE n > 1 AND prev IS DISTINCT FROM status GROUP BY 1, 2
"""

TOP_STOLEN_MANUFACTURERS_SQL = _VALID_LATEST_CTE + """
, names AS (
  SELECT lower(regexp_replace(manufacturer_name, '^\\s+|\\s+$', '', 'g')) AS manufacturer FROM latest WHERE stolen
), counts AS (
  SELECT manufacturer, count(*)::BIGINT AS bikes FROM names
  WHERE manufacturer IS NOT NULL AND manufacturer <> '' GROUP BY manufacturer
)
SELECT CAST(row_number() OVER (ORDER BY bikes DESC, manufacturer ASC) AS INTEGER) AS rank, manufacturer, bikes
FROM counts ORDER BY bikes DESC, manufacturer ASC LIMIT 20
"""

_THEFT_FIELDS_CTE = """
, th AS (
  SELECT id, stolen,
    CASE WHEN json_type(sr, '$.date_stolen') IN ('BIGINT', 'UBIGINT') THEN CAST(sr->>'$.date_stolen' AS BIGINT) END AS t_date,
    CASE WHEN json_type(sr, '$.created_at') IN ('BIGINT', 'UBIGINT') THEN CAST(sr->>'$.created_at' AS BIGINT) END AS t_created,
    CASE WHEN json_type(sr, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(sr->>'$.latitude' AS DOUBLE) END AS lat,
    CASE WHEN json_type(sr, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(sr->>'$.longitude' AS DOUBLE) END AS lon,
    CASE WHEN json_type(sr, '$.police_report_number') = 'VARCHAR' THEN sr->>'$.police_report_number' END AS prn
  FROM latest WHERE sr IS NOT NULL
)
"""

POLICE_REPORT_SHARE_SQL = _VALID_LATEST_CTE + _THEFT_FIELDS_CTE + """
SELECT strftime(make_timestamp(t_date * 1000000), '%Y-%m') AS month, count(*)::BIGINT AS thefts,
       count(*) FILTER (WHERE prn IS NOT NULL AND regexp_replace(prn, '^\\s+|\\s+$', '', 'g') <> '')::BIGINT AS reported,
       (count(*) FILTER (WHERE prn IS NOT NULL AND regexp_replace(prn, '^\\s+|\\s+$', '', 'g') <> '') / count(*))::DOUBLE AS share
FROM th GROUP BY 1
"""

THEFT_GRID_COUNTS_SQL = _VALID_LATEST_CTE + _THEFT_FIELDS_CTE + """
SELECT CAST(floor(lat * 10.0) AS INTEGER) AS cell_y, CAST(floor(lon * 10.0) AS INTEGER) AS cell_x, count(*)::BIGINT AS bikes
FROM th WHERE stolen AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

THEFTS_NEAR_POINT_SQL = _VALID_LATEST_CTE + _THEFT_FIELDS_CTE + """
, p0 AS (SELECT lat AS lat0, lon AS lon0 FROM th WHERE lat IS NOT NULL AND lon IS NOT NULL ORDER BY id LIMIT 1),
d AS (
  SELECT id, 2 * 6371.0 * asin(sqrt(
           pow(sin(radians(lat0 - lat) / 2), 2) + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(lon0 - lon) / 2), 2)
         )) AS distance_km
  FROM th, p0 WHERE stolen AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT id, distance_km FROM d WHERE distance_km <= 25.0
"""

COMPONENT_COUNTS_BY_TYPE_SQL = _VALID_LATEST_CTE + """
, el AS (
  SELECT id, json_extract(comps, concat('$[', i, ']')) AS e
  FROM latest, range(CAST(coalesce(json_array_length(comps), 0) AS BIGINT)) AS r(i)
  WHERE comps IS NOT NULL
)
SELECT CASE WHEN json_type(e, '$.component_type') = 'VARCHAR' THEN e->>'$.component_type'
            WHEN json_type(e, '$.component_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
            THEN CAST(json_extract(e, '$.component_type') AS VARCHAR) END AS component_type,
       count(*)::BIGINT AS components, count(DISTINCT id)::BIGINT AS bikes
FROM el WHERE json_type(e) = 'OBJECT' GROUP BY 1
"""

_SERIAL_NORM_CTE = """
, sn AS (
  SELECT id, serial, upper(regexp_replace(serial, '\\s+', '', 'g')) AS serial_norm FROM latest
), sn2 AS (SELECT id, serial, serial_norm FROM sn WHERE serial_norm NOT IN ('', 'UNKNOWN', 'HIDDEN'))
"""

SHARED_SERIALS_SQL = _VALID_LATEST_CTE + _SERIAL_NORM_CTE + """
SELECT serial_norm, count(*)::BIGINT AS bikes, list(id ORDER BY id) AS ids
FROM sn2 GROUP BY serial_norm HAVING count(*) >= 2
"""

FIND_BY_SERIAL_SQL = _VALID_LATEST_CTE + _SERIAL_NORM_CTE + """
, top AS (SELECT serial_norm FROM sn2 GROUP BY serial_norm ORDER BY count(*) DESC, serial_norm ASC LIMIT 1)
SELECT id, serial FROM sn2 WHERE serial_norm = (SELECT serial_norm FROM top)
"""

BIKE_ROWS_FOR_ID_SQL = _VALID_LATEST_CTE + """
, top AS (SELECT id FROM b GROUP BY id ORDER BY count(*) DESC, id ASC LIMIT 1)
SELECT partition::INTEGER AS partition, "offset"::BIGINT AS "offset", id, registration_updated_at, status, stolen, frame_model
FROM b WHERE id = (SELECT id FROM top)
"""

FIELD_CHANGE_LOG_SQL = _VALID_LATEST_CTE + """
, ver AS (
  SELECT *, row_number() OVER (PARTITION BY id, registration_updated_at ORDER BY ts, partition, "offset") AS rk
  FROM b WHERE registration_updated_at IS NOT NULL
), seq AS (
  SELECT id, registration_updated_at,
         status, lag(status) OVER w AS p_status,
         CAST(stolen AS VARCHAR) AS stolen, CAST(lag(stolen) OVER w AS VARCHAR) AS p_stolen,
         serial, lag(serial) OVER w AS p_serial,
         frame_model, lag(frame_model) OVER w AS p_frame_model,
         frame_size, lag(frame_size) OVER w AS p_frame_size,
         description, lag(description) OVER w AS p_description,
         row_number() OVER w AS n
  FROM ver WHERE rk = 1
  WINDOW w AS (PARTITION BY id ORDER BY registration_updated_at)
)
SELECT id, registration_updated_at, 'status' AS field, p_status AS old_value, status AS new_value FROM seq WHERE n > 1 AND p_status IS DISTINCT FROM status
UNION ALL SELECT id, registration_updated_at, 'stolen', p_stolen, stolen FROM seq WHERE n > 1 AND p_stolen IS DISTINCT FROM stolen
UNION ALL SELECT id, registration_updated_at, 'serial', p_serial, serial FROM seq WHERE n > 1 AND p_serial IS DISTINCT FROM serial
UNION ALL SELECT id, registration_updated_at, 'frame_model', p_frame_model, frame_model FROM seq WHERE n > 1 AND p_frame_model IS DISTINCT FROM frame_model
UNION ALL SELECT id, registration_updated_at, 'frame_size', p_frame_size, frame_size FROM seq WHERE n > 1 AND p_frame_size IS DISTINCT FROM frame_size
UNION ALL SELECT id, registration_updated_at, 'description', p_description, description FROM seq WHERE n > 1 AND p_description IS DISTINCT FROM description
"""
