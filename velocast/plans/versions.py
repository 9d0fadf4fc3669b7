"""Jobs over the versioned bikes table: edits, history, time travel, diffs and change feed.

Version 0 holds every valid message (record key, bike id and the editable
fields). Requested edits are validated and each accepted one is committed as
the next version, in (requested_at, edit_id) order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.reports import top_k, update_report
from velocast.operators.state import latest_state
from velocast.operators.versions import VersionedTable, typed_value
from velocast.plans.common import bikes, built_once
from velocast.schemas import EDITABLE_FIELDS
from velocast.session import scratch_dir
from velocast.sources.tables import read_table

REPORT_DIMENSIONS = ["type_of_cycle", "year"]
ROW_KEY = ["partition", "offset"]
VERSION_COLUMNS = [*ROW_KEY, "id", *EDITABLE_FIELDS]
EDIT_COLUMNS = ["edit_id", "bike_id", "field", "new_value", "requested_at"]


def edit_outcomes(edits: DataFrame) -> DataFrame:
    """Validate edits: unknown_field, bad_value, or null (still to be matched against the table).

    Identical rows count once. Field names must match exactly; a year must be a
    plain decimal integer that fits an int, and stolen must be true or false.
    """
    e = edits.select(*EDIT_COLUMNS).distinct()
    v = F.col("new_value")
    year_ok = v.rlike(r"^-?[0-9]+$") & v.try_cast("int").isNotNull()
    stolen_ok = F.lower(v).isin("true", "false")
    value_ok = v.isNull() | F.when(F.col("field") == "year", year_ok).when(F.col("field") == "stolen", stolen_ok).otherwise(
        F.lit(True)
    )
    check = (
        F.when(~F.col("field").isin(*EDITABLE_FIELDS), F.lit("unknown_field"))
        .when(~value_ok, F.lit("bad_value"))
    )
    return e.withColumn("_check", check)


def _write_bike_table(spark: SparkSession, base_dir: str, with_edits: bool) -> str:
    table = VersionedTable(spark, scratch_dir(spark, "bikes-versions"), key="id")
    table.write(bikes(spark, base_dir, [*EDITABLE_FIELDS, "type_of_cycle"]).select(*VERSION_COLUMNS, "type_of_cycle"))
    if with_edits:
        checked = edit_outcomes(read_table(spark, base_dir, "bike_edits")).persist()
        try:
            table.update_by_key(
                checked.where(F.col("_check").isNull()),
                order=["requested_at", "edit_id"],
                op_id="edit_id",
                key="bike_id",
                column="field",
                value="new_value",
            )
        finally:
            checked.unpersist()
    return table.root


def build_bike_table(spark: SparkSession, base_dir: str, with_edits: bool = True) -> tuple[VersionedTable, DataFrame | None]:
    """The versioned bikes table with version 0 from the feed and each accepted edit as a version.

    With edits, the table is built once per application and input, and the
    jobs that only read it share it; returns the table and the edit outcomes.
    Without edits, a new table is written, for jobs that go on to update it.
    """
    if not with_edits:
        return VersionedTable(spark, _write_bike_table(spark, base_dir, False), key="id"), None
    root = built_once(
        spark, "bikes-versions", base_dir, ["bike_feed", "bike_edits"], lambda: _write_bike_table(spark, base_dir, True)
    )
    table = VersionedTable(spark, root, key="id")
    applied = table.commits().where(F.col("operation") == "update").select(
        F.col("op_id").alias("edit_id"), "version", "rows_updated"
    )
    checked = edit_outcomes(read_table(spark, base_dir, "bike_edits"))
    outcomes = checked.join(applied, "edit_id", "left").select(
        "edit_id",
        F.coalesce(
            F.col("_check"), F.when(F.col("version").isNotNull(), F.lit("applied")).otherwise(F.lit("no_match"))
        ).alias("outcome"),
        F.col("version").cast("long"),
        F.coalesce(F.col("rows_updated"), F.lit(0)).cast("long").alias("rows_updated"),
    )
    return table, outcomes


def apply_bike_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply requested field edits as conditional updates by bike id; one outcome per edit."""
    _, outcomes = build_bike_table(spark, base_dir)
    return outcomes


def _history(table: VersionedTable) -> DataFrame:
    return table.history().select(
        "version", "operation", F.col("op_id").alias("edit_id"), "rows_inserted", "rows_updated"
    )


def bikes_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per version of the bikes table, newest first."""
    table, _ = build_bike_table(spark, base_dir)
    return _history(table)


def last_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest commit of the bikes table."""
    table, _ = build_bike_table(spark, base_dir)
    return _history(table).orderBy(F.desc("version")).limit(1)


def bikes_as_of(spark: SparkSession, base_dir: str, v: int | None = None) -> DataFrame:
    """The bikes table as it was at version v (default: the 100th applied edit, or the last version)."""
    table, _ = build_bike_table(spark, base_dir)
    if v is None:
        v = min(100, table.last_version())
    return table.snapshot(v).select(*VERSION_COLUMNS)


def bikes_rows_added(spark: SparkSession, base_dir: str, a: int = 0, b: int = 1) -> DataFrame:
    """Distinct rows of version b absent from version a."""
    table, _ = build_bike_table(spark, base_dir)
    added, _removed = table.diff(a, b)
    return added.select(*VERSION_COLUMNS)


def bikes_rows_removed(spark: SparkSession, base_dir: str, a: int = 0, b: int = 1) -> DataFrame:
    """Distinct rows of version a absent from version b."""
    table, _ = build_bike_table(spark, base_dir)
    _added, removed = table.diff(a, b)
    return removed.select(*VERSION_COLUMNS)


def bikes_change_feed(spark: SparkSession, base_dir: str, a: int = 0, b: int | None = None) -> DataFrame:
    """Inserts and before/after images of updated rows committed in versions a..b."""
    table, _ = build_bike_table(spark, base_dir)
    feed = table.change_feed(a, b)
    return feed.select(F.col("commit_version").cast("long"), "change_type", *VERSION_COLUMNS)


def bike_report_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message counts of the bikes table after each version, where they changed.

    The report is stored for version 0 and then brought up to date with all edits from their changes alone.
    """
    table, _ = build_bike_table(spark, base_dir)
    location = f"{scratch_dir(spark, 'report')}/counts"
    last = table.last_version()
    update_report(table.change_feed(0, 0, REPORT_DIMENSIONS), location, REPORT_DIMENSIONS)
    if last:
        update_report(table.change_feed(1, last, REPORT_DIMENSIONS), location, REPORT_DIMENSIONS)
    return spark.read.parquet(location)


def edit_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row that an applied edit updated, with the field before and after, who asked and when."""
    table, outcomes = build_bike_table(spark, base_dir)
    edits = read_table(spark, base_dir, "bike_edits").select("edit_id", "actor", "requested_at", "field").distinct()
    applied = outcomes.where("outcome = 'applied'").select("edit_id", F.col("version").alias("commit_version")).join(edits, "edit_id")
    changes = table.updated_rows(columns=[*ROW_KEY, *EDITABLE_FIELDS], about=applied)

    def value(at: str) -> Column:
        return F.coalesce(*[F.when(F.col("field") == c, F.col(f"{at}.{c}").cast("string")) for c in EDITABLE_FIELDS])

    return changes.select(
        "edit_id",
        F.col("commit_version").alias("version"),
        "actor",
        "requested_at",
        *[f"before.{c}" for c in ROW_KEY],
        "id",
        "field",
        value("before").alias("old_value"),
        value("after").alias("new_value"),
    )


def undo_actor_edits(spark: SparkSession, base_dir: str, actor: str = "import") -> DataFrame:
    """Take back one actor's edits in one new version, keep everyone else's; returns each value that changes."""
    table = VersionedTable(spark, _write_bike_table(spark, base_dir, True), key="id")
    edits = read_table(spark, base_dir, "bike_edits").where(F.col("actor") == actor)
    v = table.undo_updates(edits.select(F.col("edit_id").alias("op_id")))
    if v is None:
        text = "field string, old_value string, new_value string, version bigint"
        return spark.createDataFrame([], f"partition int, offset bigint, id bigint, {text}")
    values = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"_old.{c}").cast("string").alias("old_value"),
            F.col(c).cast("string").alias("new_value"),
            F.col("_version").alias("version"),
        )
        for c in EDITABLE_FIELDS
    ]
    undone = table.written("replaced", v).where(F.col("_version") == v)
    return undone.select(*ROW_KEY, "id", F.inline(F.array(*values))).where("NOT old_value <=> new_value")


def preview_snapshot(spark: SparkSession, base_dir: str, v: int = 0, n: int = 5) -> DataFrame:
    """The first n rows of version v by (partition, offset), ranked from 1."""
    table, _ = build_bike_table(spark, base_dir)
    snap = table.snapshot(v).select(*VERSION_COLUMNS)
    return top_k(snap, [F.asc("partition"), F.asc("offset")], n).select(
        F.col("rank").cast("int"), *VERSION_COLUMNS
    )


def first_bike_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest bike id of version 0 and how many rows it has."""
    counts = bikes(spark, base_dir, ["id"]).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy("id").limit(1)


def update_bike_where(spark: SparkSession, base_dir: str, value: str = "test") -> DataFrame:
    """Set frame_model on every row of the first bike id of version 0; returns the changed rows."""
    table, _ = build_bike_table(spark, base_dir, with_edits=False)
    first = table.snapshot(0).agg(F.min("id").alias("id")).first()["id"]
    if first is None:
        return spark.createDataFrame(
            [], "partition int, offset bigint, id bigint, old_frame_model string, frame_model string, version bigint"
        )
    request = spark.createDataFrame([(0, int(first), "frame_model", value)], "op long, id long, field string, value string")
    applied = table.update_by_key(request, ["op"], "op", "id", "field", "value").first()
    if applied is None:
        return spark.createDataFrame(
            [], "partition int, offset bigint, id bigint, old_frame_model string, frame_model string, version bigint"
        )
    v = int(applied["version"])
    ch = table.change_feed(v, v)
    pre = ch.where(F.col("change_type") == "update_preimage").select(*ROW_KEY, "id", F.col("frame_model").alias("old_frame_model"))
    post = ch.where(F.col("change_type") == "update_postimage").select(*ROW_KEY, "frame_model", F.col("commit_version").alias("version"))
    return pre.join(post, ROW_KEY).select(*ROW_KEY, "id", "old_frame_model", "frame_model", F.col("version").cast("long"))


CLEANED_FIELDS = ["serial", "manufacturer_name", "frame_model"]


def clean_bike_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trim serials, maker and model names in one update, blank ones to null; returns the changed rows."""
    table = VersionedTable(spark, scratch_dir(spark, "bikes-cleaned"), key="id")
    fields = list(dict.fromkeys([*EDITABLE_FIELDS, *CLEANED_FIELDS]))
    table.write(bikes(spark, base_dir, fields).select(*ROW_KEY, "id", *fields))
    clean = {c: F.nullif(F.trim(F.col(c)), F.lit("")) for c in CLEANED_FIELDS}
    unclean = reduce(or_, [~clean[c].eqNullSafe(F.col(c)) for c in CLEANED_FIELDS])
    table.update_where(unclean, clean)
    changed = table.written("replaced", table.last_version())
    if changed is None:
        text = ", ".join(f"old_{c} string, {c} string" for c in CLEANED_FIELDS)
        return spark.createDataFrame([], f"partition int, offset bigint, id bigint, {text}, version bigint")
    pairs = [x for c in CLEANED_FIELDS for x in (F.col(f"_old.{c}").alias(f"old_{c}"), F.col(c))]
    return changed.select(*ROW_KEY, "id", *pairs, F.col("_version").alias("version"))


def corrected_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state of each bike, with every field that was edited later taken from its last valid edit."""
    fields = EDITABLE_FIELDS
    latest = latest_state(bikes(spark, base_dir, ["registration_updated_at", *fields]), ["registration_updated_at", *fields])
    edits = edit_outcomes(read_table(spark, base_dir, "bike_edits")).where("_check IS NULL")
    edit = F.struct("requested_at", "edit_id", "new_value")
    last = edits.groupBy(F.col("bike_id").alias("id")).agg(
        *[F.max(F.when(F.col("field") == f, edit)).alias(f"_{f}") for f in fields]
    )

    def newer(f: str) -> Column:
        at = F.unix_micros(F.col(f"_{f}.requested_at")) / 1_000_000
        updated = F.col("registration_updated_at")
        return F.col(f"_{f}").isNotNull() & (updated.isNull() | (at > updated))

    merged = [
        F.when(newer(f), typed_value(F.col(f"_{f}.new_value"), latest.schema[f].dataType)).otherwise(F.col(f)).alias(f)
        for f in fields
    ]
    count = sum((newer(f).cast("int") for f in fields), F.lit(0))
    return latest.join(last, "id", "left").select("id", *merged, count.alias("corrections"))


def audit_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit run: history, read version 0, update the first bike's frame_model, read it back, diff.

    Returns one row per step with the version it concerns and the rows involved.
    """
    table, _ = build_bike_table(spark, base_dir, with_edits=False)
    steps = [("history", table.last_version(), table.history().count())]
    v0 = table.snapshot(0)
    steps.append(("read", 0, v0.count()))
    first = v0.agg(F.min("id").alias("id")).first()["id"]
    applied = None
    if first is not None:
        request = spark.createDataFrame([(0, int(first), "frame_model", "test")], "op long, id long, field string, value string")
        applied = table.update_by_key(request, ["op"], "op", "id", "field", "value").first()
    new_v = int(applied["version"]) if applied else table.last_version()
    steps.append(("update", new_v, int(applied["rows_updated"]) if applied else 0))
    steps.append(("history", new_v, table.history().count()))
    steps.append(("read", new_v, table.snapshot(new_v).count()))
    added, removed = table.diff(0, new_v)
    steps.append(("rows_added", new_v, added.count()))
    steps.append(("rows_removed", new_v, removed.count()))
    return spark.createDataFrame(
        [(i, s, v, n) for i, (s, v, n) in enumerate(steps)], "step_no int, step string, version bigint, rows bigint"
    )


# DuckDB SQL of the expected rows over the same tables, registered as views by table name.
FIRST_BIKE_KEY_SQL = """
WITH v AS (
  SELECT CAST(decode(value)->>'$.bike.id' AS BIGINT) AS id FROM bike_feed
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value), '$.bike') = 'OBJECT'
    AND json_type(decode(value), '$.bike.id') IN ('BIGINT', 'UBIGINT')
)
SELECT id, count(*)::BIGINT AS rows FROM v WHERE id = (SELECT min(id) FROM v) GROUP BY id
"""

# The versioned bikes table in DuckDB: version 0 rows with typed editable fields,
# validated edits numbered in (requested_at, edit_id) order, and for a version v
# the newest applied edit of each (bike, field) laid over the row.
_STRING_FIELDS = ["frame_model", "frame_size", "paint_description", "serial", "status", "name", "description"]
_V0_COLUMNS = ",\n    ".join(
    [f"CASE WHEN json_type(s, '$.bike.{f}') = 'VARCHAR' THEN s->>'$.bike.{f}' END AS {f}" for f in _STRING_FIELDS]
    + [
        "CASE WHEN json_type(s, '$.bike.year') IN ('BIGINT', 'UBIGINT') THEN CAST(s->>'$.bike.year' AS INTEGER) END AS year",
        "CASE WHEN json_type(s, '$.bike.stolen') = 'BOOLEAN' THEN CAST(s->>'$.bike.stolen' AS BOOLEAN) END AS stolen",
    ]
)
_EDITABLE = ", ".join(f"'{f}'" for f in EDITABLE_FIELDS)
_VERSIONED_CTE = f"""
WITH f AS (SELECT partition, "offset", decode(value) AS s FROM bike_feed WHERE value IS NOT NULL),
v0 AS (
  SELECT partition::INTEGER AS partition, "offset"::BIGINT AS "offset", CAST(s->>'$.bike.id' AS BIGINT) AS id,
    {_V0_COLUMNS}
  FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
),
e AS (SELECT DISTINCT edit_id, bike_id, field, new_value, requested_at FROM bike_edits),
chk AS (
  SELECT *, CASE
    WHEN field NOT IN ({_EDITABLE}) THEN 'unknown_field'
    WHEN new_value IS NOT NULL AND field = 'year'
         AND NOT (regexp_full_match(new_value, '-?[0-9]+') AND try_cast(new_value AS INTEGER) IS NOT NULL) THEN 'bad_value'
    WHEN new_value IS NOT NULL AND field = 'stolen' AND lower(new_value) NOT IN ('true', 'false') THEN 'bad_value'
    WHEN bike_id NOT IN (SELECT id FROM v0) THEN 'no_match'
    ELSE 'applied' END AS outcome
  FROM e
),
app AS (
  SELECT edit_id, bike_id, field, new_value, row_number() OVER (ORDER BY requested_at, edit_id) AS version
  FROM chk WHERE outcome = 'applied'
),
cnt AS (SELECT id, count(*) AS n FROM v0 GROUP BY id)
"""


def _overrides(where: str) -> str:
    parts = ", ".join(
        f"arg_max({{'v': new_value}}, version) FILTER (WHERE field = '{f}') AS o_{f}" for f in EDITABLE_FIELDS
    )
    return f"SELECT bike_id, {parts} FROM app WHERE {where} GROUP BY bike_id"


def _laid_over(prefix: str = "o") -> str:
    cols = [f"CASE WHEN {prefix}_{f} IS NOT NULL THEN {prefix}_{f}.v ELSE r.{f} END AS {f}" for f in _STRING_FIELDS]
    cols.append(f"CASE WHEN {prefix}_year IS NOT NULL THEN CAST({prefix}_year.v AS INTEGER) ELSE r.year END AS year")
    cols.append(f"CASE WHEN {prefix}_stolen IS NOT NULL THEN lower({prefix}_stolen.v) = 'true' ELSE r.stolen END AS stolen")
    return ", ".join(cols)


APPLY_BIKE_EDITS_SQL = _VERSIONED_CTE + """
SELECT c.edit_id, c.outcome, a.version::BIGINT AS version,
       (CASE WHEN a.version IS NULL THEN 0 ELSE cnt.n END)::BIGINT AS rows_updated
FROM chk c LEFT JOIN app a ON c.edit_id = a.edit_id LEFT JOIN cnt ON c.bike_id = cnt.id
"""

BIKES_HISTORY_SQL = _VERSIONED_CTE + """
SELECT 0::BIGINT AS version, 'write' AS operation, CAST(NULL AS BIGINT) AS edit_id,
       (SELECT count(*) FROM v0)::BIGINT AS rows_inserted, 0::BIGINT AS rows_updated
UNION ALL
SELECT a.version::BIGINT, 'update', a.edit_id, 0::BIGINT, cnt.n::BIGINT FROM app a JOIN cnt ON a.bike_id = cnt.id
"""

LAST_COMMIT_SQL = "SELECT * FROM (" + BIKES_HISTORY_SQL + ") ORDER BY version DESC LIMIT 1"

BIKES_AS_OF_SQL = _VERSIONED_CTE + f"""
, target AS (SELECT least(100, coalesce(max(version), 0)) AS v FROM app),
ov AS ({_overrides("version <= (SELECT v FROM target)")})
SELECT r.partition, r."offset", r.id, {_laid_over()}
FROM v0 r LEFT JOIN ov ON r.id = ov.bike_id
"""

_SNAP_0_1 = f"""
, ov1 AS ({_overrides("version <= 1")}),
s1 AS (SELECT r.partition, r."offset", r.id, {_laid_over()} FROM v0 r LEFT JOIN ov1 ON r.id = ov1.bike_id),
s0 AS (SELECT partition, "offset", id, {", ".join(EDITABLE_FIELDS)} FROM v0)
"""

BIKES_ROWS_ADDED_SQL = _VERSIONED_CTE + _SNAP_0_1 + "SELECT * FROM s1 EXCEPT SELECT * FROM s0"

BIKES_ROWS_REMOVED_SQL = _VERSIONED_CTE + _SNAP_0_1 + "SELECT * FROM s0 EXCEPT SELECT * FROM s1"

_STATE_AT = ", ".join(
    f"arg_max({{'v': a2.new_value}}, a2.version) FILTER (WHERE a2.field = '{f}' AND a2.version <= k.version) AS post_{f}, "
    f"arg_max({{'v': a2.new_value}}, a2.version) FILTER (WHERE a2.field = '{f}' AND a2.version < k.version) AS pre_{f}"
    for f in EDITABLE_FIELDS
)

BIKES_CHANGE_FEED_SQL = _VERSIONED_CTE + f"""
, states AS (
  SELECT k.version, k.bike_id, {_STATE_AT}
  FROM app k JOIN app a2 ON a2.bike_id = k.bike_id AND a2.version <= k.version
  GROUP BY k.version, k.bike_id
)
SELECT 0::BIGINT AS commit_version, 'insert' AS change_type, partition, "offset", id, {", ".join(EDITABLE_FIELDS)} FROM v0
UNION ALL
SELECT st.version::BIGINT, 'update_preimage', r.partition, r."offset", r.id, {_laid_over("pre")}
FROM states st JOIN v0 r ON r.id = st.bike_id
UNION ALL
SELECT st.version::BIGINT, 'update_postimage', r.partition, r."offset", r.id, {_laid_over("post")}
FROM states st JOIN v0 r ON r.id = st.bike_id
"""

PREVIEW_SNAPSHOT_SQL = _VERSIONED_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY partition, "offset") AS INTEGER) AS rank, partition, "offset", id,
       {", ".join(EDITABLE_FIELDS)}
FROM v0 ORDER BY partition, "offset" LIMIT 5
"""

UPDATE_BIKE_WHERE_SQL = _VERSIONED_CTE + """
SELECT partition, "offset", id, frame_model AS old_frame_model, 'test' AS frame_model, 1::BIGINT AS version
FROM v0 WHERE id = (SELECT min(id) FROM v0)
"""

CLEAN_BIKE_TEXT_SQL = """
WITH f AS (SELECT partition, "offset", decode(value) AS s FROM bike_feed WHERE value IS NOT NULL),
v AS (
  SELECT partition::INTEGER AS partition, "offset"::BIGINT AS "offset", CAST(s->>'$.bike.id' AS BIGINT) AS id,
    CASE WHEN json_type(s, '$.bike.serial') = 'VARCHAR' THEN s->>'$.bike.serial' END AS a,
    CASE WHEN json_type(s, '$.bike.manufacturer_name') = 'VARCHAR' THEN s->>'$.bike.manufacturer_name' END AS b,
    CASE WHEN json_type(s, '$.bike.frame_model') = 'VARCHAR' THEN s->>'$.bike.frame_model' END AS c
  FROM f
  WHERE json_valid(s) AND json_type(s, '$.bike') = 'OBJECT' AND json_type(s, '$.bike.id') IN ('BIGINT', 'UBIGINT')
)
SELECT partition, "offset", id, a AS old_serial, nullif(trim(a, ' '), '') AS serial,
       b AS old_manufacturer_name, nullif(trim(b, ' '), '') AS manufacturer_name,
       c AS old_frame_model, nullif(trim(c, ' '), '') AS frame_model, 1::BIGINT AS version
FROM v
WHERE a = '' OR a LIKE ' %' OR a LIKE '% ' OR b = '' OR b LIKE ' %' OR b LIKE '% ' OR c = '' OR c LIKE ' %' OR c LIKE '% '
"""

_LATER_EDIT = "(x.{f} IS NOT NULL AND (rua IS NULL OR epoch_us(x.{f}.at) > rua * 1000000))"
_CORRECTED = {f: f"CASE WHEN {_LATER_EDIT.format(f=f)} THEN x.{f}.v ELSE l.{f}::VARCHAR END" for f in EDITABLE_FIELDS}
_CORRECTED["year"] = f"CAST({_CORRECTED['year']} AS INTEGER)"
_CORRECTED["stolen"] = f"CAST(lower({_CORRECTED['stolen']}) AS BOOLEAN)"

CORRECTED_BIKES_SQL = _VERSIONED_CTE + f"""
, r AS (
  SELECT v0.*, TRY_CAST(CASE WHEN json_type(s, '$.bike.registration_updated_at') IN ('BIGINT', 'UBIGINT')
                        THEN s->>'$.bike.registration_updated_at' END AS BIGINT) AS rua, b.ts
  FROM v0 JOIN (SELECT DISTINCT partition, "offset", ts, decode(value) AS s FROM bike_feed) b
    ON v0.partition = b.partition AND v0."offset" = b."offset"
), l AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY rua DESC NULLS LAST, ts DESC, partition DESC, "offset" DESC) = 1
), x AS (
  SELECT bike_id, {", ".join(
      f"arg_max({{'v': new_value, 'at': requested_at}}, (requested_at, edit_id)) FILTER (WHERE field = '{f}') AS {f}"
      for f in EDITABLE_FIELDS)}
  FROM chk WHERE outcome IN ('applied', 'no_match') GROUP BY bike_id
)
SELECT l.id, {", ".join(f"{sql} AS {f}" for f, sql in _CORRECTED.items())},
       ({" + ".join(_LATER_EDIT.format(f=f) + "::INTEGER" for f in EDITABLE_FIELDS)})::INTEGER AS corrections
FROM l LEFT JOIN x ON l.id = x.bike_id
"""

_AS_TEXT = ", ".join(f"('{f}', o.{f}::VARCHAR, n.{f}::VARCHAR)" for f in EDITABLE_FIELDS)

UNDO_ACTOR_EDITS_SQL = _VERSIONED_CTE + f"""
, ov_all AS ({_overrides("true")}),
ov_kept AS ({_overrides("edit_id NOT IN (SELECT edit_id FROM bike_edits WHERE actor = 'import')")}),
o AS (SELECT r.partition, r."offset", r.id, {_laid_over()} FROM v0 r LEFT JOIN ov_all ON r.id = ov_all.bike_id),
n AS (SELECT r.partition, r."offset", r.id, {_laid_over()} FROM v0 r LEFT JOIN ov_kept ON r.id = ov_kept.bike_id)
SELECT o.partition, o."offset", o.id, x.field, x.old_value, x.new_value, (SELECT max(version) + 1 FROM app)::BIGINT AS version
FROM o JOIN n ON o.partition = n.partition AND o."offset" = n."offset",
  LATERAL (VALUES {_AS_TEXT}) AS x(field, old_value, new_value)
WHERE x.old_value IS DISTINCT FROM x.new_value
"""
