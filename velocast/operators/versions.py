"""A versioned table kept as Parquet: inserted rows, a per-key update log and a commit log.

Layout under `root`:

* `rows/`    rows inserted by write commits, with `_version` (the inserting version);
* `updates/` one row per committed update: `_version`, the key, the column set
  and its new value as text (cast to the column's type when read);
* `replaced/` the new rows of conditional updates and undos, each with the row it replaces;
* `deleted/` deleted rows as they were;
* `adopted/` the files of a stored table that version 0 takes over where they are;
* `commits/` one row per version: version, operation, op_id, rows_inserted,
  rows_updated, rows_deleted.

Each transaction has an id of its own and writes its own folder below these; the
commit rows are written last and name the transaction. Readers join with them, so what
a failed transaction has left is never seen.

Updates are merge-on-read: a snapshot at version v is the inserted rows with
the newest update of each (key, column) up to v laid over them. Many updates
are committed in one job, each one its own version, so applying thousands of
edits costs a few jobs rather than thousands. Readers are not isolated from a
write in progress; use a transactional table format when that is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.joins import join_spread
from velocast.operators.sequence import running_last, with_sequence
from velocast.sources import fs

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("op_id", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_deleted", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("txn", T.StringType()),
    ]
)
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("_version", T.LongType()),
        T.StructField("_key", T.LongType()),
        T.StructField("_column", T.StringType()),
        T.StructField("_value", T.StringType()),
    ]
)

# The operations that write to each folder.
WRITTEN_BY = {"rows": ["write"], "updates": ["update"], "replaced": ["update_where", "undo"], "deleted": ["delete"]}


class UnknownVersionError(ValueError):
    pass


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Text of an update cast to a column type; booleans accept true/false in any case."""
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


class VersionedTable:
    """Row versions of a table keyed by a bigint `key` column."""

    def __init__(self, spark: SparkSession, root: str, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self._adopted: Row | None = None

    # -- storage ---------------------------------------------------------------
    def commits(self) -> DataFrame:
        if not fs.has_data_files(self.spark, f"{self.root}/commits"):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits").select(*COMMIT_SCHEMA.names)
        return rows.fillna(0, ["rows_deleted"])

    def last_version(self) -> int | None:
        row = self.commits().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def written(self, folder: str, upto: int) -> DataFrame | None:
        """What committed transactions have written to a folder for versions up to `upto`; None if that is nothing.

        New rows in `replaced` and deleted ones in `deleted` carry the row as it was in `_old`.
        """
        done = self.commits().where(F.col("operation").isin(*WRITTEN_BY[folder]) & (F.col("version") <= upto))
        if done.isEmpty():
            return None
        adopted = self._adopted_rows() if folder == "rows" else None
        if adopted is not None and not fs.has_data_files(self.spark, f"{self.root}/{folder}"):
            return adopted
        rows = self.spark.read.parquet(f"{self.root}/{folder}").where(F.col("_version") <= upto)
        rows = rows.join(done.select(F.col("txn").alias("_txn")), "_txn", "left_semi").drop("_txn")
        return rows if adopted is None else adopted.unionByName(rows)

    def _adopted_rows(self) -> DataFrame | None:
        """Rows of the adopted files, each numbered by its file and its place there; None if there are none."""
        if self._adopted is None and fs.has_data_files(self.spark, f"{self.root}/adopted"):
            done = self.commits().select(F.col("txn").alias("_txn"))
            self._adopted = self.spark.read.parquet(f"{self.root}/adopted").join(done, "_txn", "left_semi").first()
        if self._adopted is None:
            return None
        schema = T.StructType.fromJson(json.loads(self._adopted["schema"]))
        rows = self.spark.read.schema(schema).parquet(self._adopted["location"])
        rows = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
        files = self.spark.read.parquet(f"{self.root}/adopted/_txn={self._adopted['_txn']}").select("_file", "_number")
        row = (F.shiftleft("_number", 40) + F.col("_at")).alias("_row")
        return rows.join(F.broadcast(files), "_file").select(*rows.columns[:-2], F.lit(0).cast("long").alias("_version"), row)

    def _committed_rows(self, upto: int) -> DataFrame:
        """Stored rows, with the version that replaced or deleted each in `_until`."""
        rows, new, deleted = (self.written(folder, upto) for folder in ("rows", "replaced", "deleted"))
        if new is not None:
            rows = rows.unionByName(new.drop("_old"))
        ended = [
            x.select("_old._version", "_old._row", F.col("_version").alias("_until")) for x in (new, deleted) if x is not None
        ]
        if not ended:
            return rows.withColumn("_until", F.lit(None).cast("long"))
        return rows.join(reduce(DataFrame.unionByName, ended), ["_version", "_row"], "left")

    def _current_rows(self, upto: int) -> DataFrame:
        return self._committed_rows(upto).where("_until IS NULL").drop("_until")

    def _committed_updates(self, upto: int) -> DataFrame:
        updates = self.written("updates", upto)
        return self.spark.createDataFrame([], UPDATE_SCHEMA) if updates is None else updates

    def _check(self, v: int | None) -> int:
        last = self.last_version()
        if last is None:
            raise UnknownVersionError("the table has no committed version")
        if v is None:
            return last
        if v < 0 or v > last:
            raise UnknownVersionError(f"version {v} does not exist (versions 0 to {last})")
        return int(v)

    def _commit(self, txn: str, rows: DataFrame) -> None:
        """One file, so that a transaction becomes visible as a whole."""
        rows = rows.withColumns({"committed_at": F.current_timestamp(), "txn": F.lit(txn)})
        rows.coalesce(1).write.parquet(f"{self.root}/commits/_txn={txn}")

    # -- writes ----------------------------------------------------------------
    def write(self, df: DataFrame) -> int:
        """Insert the rows of `df` as the next version; returns the newest version.

        Without rows, only a new table gets a version.
        """
        last = self.last_version()
        v, txn = 0 if last is None else last + 1, f"t{uuid.uuid4().hex}"
        folder = f"{self.root}/rows/_txn={txn}"
        marks = {"_version": F.lit(v).cast("long"), "_row": F.monotonically_increasing_id()}
        df.withColumns(marks).write.parquet(folder)
        n = self.spark.read.parquet(folder).count()
        if not n and last is not None:
            return last
        row = "version long, operation string, op_id long, rows_inserted long, rows_updated long"
        self._commit(txn, self.spark.createDataFrame([(v, "write", None, n, 0)], row))
        return v

    def adopt(self, location: str, schema: T.StructType) -> int:
        """Take the Parquet table stored at `location` as version 0 of a new table; its files are not copied.

        They must stay as they are. Files added there later don't belong to this table.
        """
        if self.last_version() is not None:
            raise ValueError("only a new table can adopt stored files")
        txn = f"t{uuid.uuid4().hex}"
        folder = f"{self.root}/adopted/_txn={txn}"
        stored = self.spark.read.schema(schema).parquet(location)
        files = stored.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("rows"))
        # One row per file.
        number = F.row_number().over(Window.orderBy("_file")).cast("long")
        about = {"_number": number, "location": F.lit(location), "schema": F.lit(schema.json())}
        files.withColumns(about).write.parquet(folder)
        n = self.spark.read.parquet(folder).agg(F.sum("rows")).first()[0] or 0
        row = "version long, operation string, op_id long, rows_inserted long, rows_updated long"
        self._commit(txn, self.spark.createDataFrame([(0, "write", None, n, 0)], row))
        return 0

    def update_by_key(
        self,
        updates: DataFrame,
        order: Sequence[Column | str],
        op_id: str,
        key: str,
        column: str,
        value: str,
    ) -> DataFrame:
        """Commit each update row (set `column` to `value` on every row whose key is `key`) as one version.

        Updates are taken in `order`; one matching no row makes no version.
        Returns (op_id, version, rows_updated) for the updates that made a version.
        """
        last = self._check(None)
        # Count rows only for the keys being updated: the semi-join drops every
        # other row before the shuffle, and the small key set is broadcast.
        wanted = updates.select(F.col(key).cast("long").alias(self.key)).distinct()
        counts = (
            self._current_rows(last)
            .join(wanted, self.key, "left_semi")
            .groupBy(self.key)
            .agg(F.count(F.lit(1)).alias("rows_updated"))
            .withColumnRenamed(self.key, "_k")
        )
        matched = updates.join(counts, updates[key] == counts["_k"]).drop("_k")
        seq = with_sequence(matched, order, "version", start=last + 1).persist()
        try:
            txn = f"t{uuid.uuid4().hex}"
            seq.select(
                F.col("version").alias("_version"),
                F.col(key).cast("long").alias("_key"),
                F.col(column).alias("_column"),
                F.col(value).cast("string").alias("_value"),
            ).write.parquet(f"{self.root}/updates/_txn={txn}")
            self._commit(
                txn,
                seq.select(
                    "version",
                    F.lit("update").alias("operation"),
                    F.col(op_id).cast("long").alias("op_id"),
                    F.lit(0).cast("long").alias("rows_inserted"),
                    F.col("rows_updated").cast("long"),
                ),
            )
        finally:
            seq.unpersist()
        return self.commits().where(F.col("version") > last).select(
            F.col("op_id").alias(op_id), "version", "rows_updated"
        )

    def update_where(self, condition: Column, changes: dict[str, Column]) -> int | None:
        """Set columns of every row that meets `condition` to new values, all as one version.

        The expressions see the row as it was. Returns the version, or None if no row meets
        the condition. The key column can't be changed.
        """
        if self.key in changes:
            raise ValueError(f"{self.key} is the key of the table and can't be changed")
        last = self._check(None)
        cols = self._columns(last)
        new = [changes.get(c, F.col(c)).cast(t).alias(c) for c, t in cols]
        old = F.struct("_version", "_row", *[c for c, _ in cols]).alias("_old")
        return self._replace(self._state(last).where(condition).select(self.key, *new, old), last + 1, "update_where")

    def _replace(self, rows: DataFrame, v: int, operation: str) -> int | None:
        """Commit new rows in place of those in `_old`; None, and no version, if there are none."""
        txn = f"t{uuid.uuid4().hex}"
        folder = f"{self.root}/replaced/_txn={txn}"
        marks = {"_version": F.lit(v).cast("long"), "_row": F.monotonically_increasing_id()}
        rows.withColumns(marks).write.parquet(folder)
        n = self.spark.read.parquet(folder).count()
        if not n:
            return None
        row = "version long, operation string, op_id long, rows_inserted long, rows_updated long"
        self._commit(txn, self.spark.createDataFrame([(v, operation, None, 0, n)], row))
        return v

    def undo_updates(self, ops: DataFrame) -> int | None:
        """Give all rows the values they would have without the updates by key named in `ops.op_id`, as one version.

        All other updates count as before. A row that a conditional update has replaced keeps what that gave it.
        Returns the version, or None if no value changes.
        """
        last = self._check(None)
        undone = self.commits().where("operation = 'update'").join(ops, "op_id", "left_semi")
        undone = undone.select(F.col("version").alias("_version"))
        updates = self._committed_updates(last)
        keys = updates.join(undone, "_version", "left_semi").select(F.col("_key").alias(self.key))
        names = [c for c, _ in self._columns(last)]
        now = self._state(last, keys).select("_version", "_row", F.struct("_version", "_row", *names).alias("_old"))
        without = self._state(last, keys, updates.join(undone, "_version", "left_anti"))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in names])
        changed = without.join(now, ["_version", "_row"]).where(~same)
        return self._replace(changed.select(self.key, *names, "_old"), last + 1, "undo")

    def delete(self, matching: DataFrame) -> int | None:
        """Delete the rows that equal a row of `matching` in all columns of the latter, as one version.

        Returns the version, or None if there is no such row. Null equals nothing.
        """
        last = self._check(None)
        v, txn = last + 1, f"t{uuid.uuid4().hex}"
        folder = f"{self.root}/deleted/_txn={txn}"
        old = F.struct("_version", "_row", *[c for c, _ in self._columns(last)]).alias("_old")
        gone = self._state(last).join(matching, matching.columns, "left_semi")
        gone.select(self.key, old, F.lit(v).cast("long").alias("_version")).write.parquet(folder)
        n = self.spark.read.parquet(folder).count()
        if not n:
            return None
        row = "version long, operation string, op_id long, rows_inserted long, rows_updated long, rows_deleted long"
        self._commit(txn, self.spark.createDataFrame([(v, "delete", None, 0, 0, n)], row))
        return v

    # -- reads -----------------------------------------------------------------
    def history(self) -> DataFrame:
        """One row per committed version, newest first."""
        return self.commits().orderBy(F.desc("version"))

    def _columns(self, upto: int) -> list[tuple[str, T.DataType]]:
        rows = self.written("rows", upto)
        return [(f.name, f.dataType) for f in rows.schema.fields if f.name not in (self.key, "_version", "_row")]

    def _overrides(self, rows: DataFrame, updates: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Newest update per (key, insert version, column) that is newer than the insert.

        Only keys that have updates are looked at, so the cost follows the
        update log rather than the size of the table.
        """
        updated = updates.select(F.col("_key").alias(self.key)).distinct()
        kv = rows.join(updated, self.key, "left_semi").select(self.key, "_version").distinct()
        cand = kv.join(
            updates.withColumnRenamed("_version", "_u").withColumnRenamed("_key", self.key), self.key
        ).where(F.col("_u") > F.col("_version"))
        return cand.groupBy(self.key, "_version").agg(
            *[
                F.max_by(
                    F.when(F.col("_column") == c, F.struct(F.col("_value").alias("v"))),
                    F.when(F.col("_column") == c, F.col("_u")),
                ).alias(f"_o_{c}")
                for c in columns
            ]
        )

    def snapshot(self, v: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table as of version v (default: the newest); optionally only rows of `keys`."""
        return self._state(self._check(v), keys).drop("_version", "_row")

    def _state(self, v: int, keys: DataFrame | None = None, updates: DataFrame | None = None) -> DataFrame:
        """Rows at version v; `updates` stands in for the committed updates by key."""
        rows = self._current_rows(v)
        if keys is not None:
            rows = rows.join(keys.select(self.key).distinct(), self.key, "left_semi")
        cols = self._columns(v)
        if updates is None:
            updates = self.written("updates", v)
        if updates is None:
            return rows.select("_version", "_row", self.key, *[c for c, _ in cols])
        if keys is not None:
            updates = updates.join(
                keys.select(F.col(self.key).alias("_key")).distinct(), "_key", "left_semi"
            )
        # New values are text, which no array or struct can be cast from.
        plain = [c for c, t in cols if not isinstance(t, (T.ArrayType, T.MapType, T.StructType))]
        joined = rows.join(self._overrides(rows, updates, plain), [self.key, "_version"], "left")
        out = ["_version", "_row", self.key] + [
            F.when(F.col(f"_o_{c}").isNotNull(), typed_value(F.col(f"_o_{c}.v"), t)).otherwise(F.col(c)).alias(c)
            if c in plain
            else F.col(c)
            for c, t in cols
        ]
        return joined.select(*out)

    def diff(self, a: int, b: int) -> tuple[DataFrame, DataFrame]:
        """(rows added, rows removed) from version a to b: distinct rows, nulls equal.

        Only keys updated in (a, b] and rows inserted or deleted in (a, b] can differ, so
        both snapshots are restricted to those keys before the set difference.
        """
        a, b = self._check(a), self._check(b)
        upd = self._committed_updates(b).where(F.col("_version") > a).select(F.col("_key").alias(self.key))
        new_rows = self._committed_rows(b).where((F.col("_version") > a) | (F.col("_until") > a)).select(self.key)
        keys = upd.unionByName(new_rows).distinct()
        old, new = self.snapshot(a, keys), self.snapshot(b, keys)
        return new.subtract(old), old.subtract(new)

    def updated_rows(
        self, a: int = 0, b: int | None = None, columns: Sequence[str] | None = None, about: DataFrame | None = None
    ) -> DataFrame:
        """Each row that an update by key touched in versions a..b, once per update.

        Gives commit_version, the key, the row's other columns `before` and `after` the update, and `rows`, which is 1.
        With `columns`, only these are kept: updates of other columns are left out, and equal rows are taken together, with
        their number in `rows`. `about` (commit_version, ...) adds its columns, and leaves out versions that it lacks.
        """
        b, a = self._check(b), self._check(a)
        cols = [(c, t) for c, t in self._columns(b) if columns is None or c in columns]
        names = [c for c, _ in cols]
        updates = self._committed_updates(b).withColumnsRenamed({"_key": self.key, "_version": "_u"})
        if columns is not None:
            updates = updates.where(F.col("_column").isin(names))
        touched = updates.where(F.col("_u") >= a).select(self.key).distinct()
        rows = self._committed_rows(b).join(touched, self.key, "left_semi")
        # An update changes only rows inserted before it, so each insert version of a key has its own state.
        inserted = rows.select(self.key, "_version").distinct()
        events = inserted.join(updates, self.key).where(F.col("_u") > F.col("_version"))
        new = {c: F.when(F.col("_column") == c, F.struct(typed_value(F.col("_value"), t).alias("v"))) for c, t in cols}
        state = running_last(events, [self.key, "_version"], "_u", new).where(F.col("_u") >= a).drop("_column", "_value")
        more = [] if about is None else [c for c in about.columns if c != "commit_version"]
        if about is not None:
            state = state.join(about.withColumnRenamed("commit_version", "_u"), "_u")
        if columns is None:
            rows = rows.withColumn("rows", F.lit(1).cast("long"))
        else:
            rows = rows.groupBy(self.key, "_version", "_until", *names).agg(F.count(F.lit(1)).alias("rows"))

        def values(at: str) -> Column:
            laid_over = [F.when(F.col(f"{at}_{c}").isNotNull(), F.col(f"{at}_{c}.v")).otherwise(F.col(c)).alias(c) for c in names]
            return F.struct(*laid_over)

        # A replaced or deleted row takes no more updates.
        updated = join_spread(rows, state, [self.key, "_version"]).where("_until IS NULL OR _u < _until")
        return updated.select(
            F.col("_u").alias("commit_version"), self.key, "rows", values("before").alias("before"), values("upto").alias("after"), *more
        )

    def change_feed(self, a: int = 0, b: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """Row changes committed in versions a..b: inserts, deletes, and before/after images of updated rows.

        With `columns`, only these are kept, and changes may stand for many equal `rows`, as in `updated_rows`.
        """
        b = self._check(b)
        a = self._check(a)
        names = [c for c, _ in self._columns(b) if columns is None or c in columns]
        count = [] if columns is None else ["rows"]
        one = [F.lit(1).cast("long").alias(c) for c in count]
        inserts = self.written("rows", b).where(F.col("_version") >= a).select(
            F.col("_version").alias("commit_version"), F.lit("insert").alias("change_type"), self.key, *names, *one
        )

        def image(kind: str, at: str) -> Column:
            return F.struct("commit_version", F.lit(kind).alias("change_type"), self.key, *[F.col(f"{at}.{c}").alias(c) for c in names], *count)

        images = F.array(image("update_preimage", "before"), image("update_postimage", "after"))
        feed = inserts.unionByName(self.updated_rows(a, b, columns).select(F.inline(images)))
        at = F.col("_version").alias("commit_version")
        deleted = self.written("deleted", b)
        if deleted is not None:
            old = [F.col(f"_old.{c}") for c in names]
            feed = feed.unionByName(
                deleted.where(F.col("_version") >= a).select(at, F.lit("delete").alias("change_type"), self.key, *old, *one)
            )
        replaced = self.written("replaced", b)
        if replaced is None:
            return feed
        before = F.struct(at, F.lit("update_preimage").alias("change_type"), self.key, *[f"_old.{c}" for c in names], *one)
        after = F.struct(at, F.lit("update_postimage").alias("change_type"), self.key, *names, *one)
        return feed.unionByName(replaced.where(F.col("_version") >= a).select(F.inline(F.array(before, after))))
