"""Deletes, undone updates, compaction and repaired rejects, on small tables."""

import pytest
from pyspark.sql import functions as F

from velocast.operators.compact import compact, read_compacted
from velocast.operators.versions import VersionedTable
from velocast.plans.upkeep import remove_bikes, repair_rejects, spelled_id
from velocast.sources.tables import write_batch_partition
from velocast.streaming.ingest import TABLES, decoded_records, stamp_batch, tables_of


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_delete_keeps_earlier_versions(spark, tmp_root):
    table = VersionedTable(spark, tmp_root)
    table.write(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, name string"))
    assert table.delete(spark.createDataFrame([(1,), (1,), (9,), (None,)], "id long")) == 1
    assert table.delete(spark.createDataFrame([(1,)], "id long")) is None
    assert [r["name"] for r in table.snapshot().orderBy("name").collect()] == ["c", "d"]
    assert table.snapshot(0).count() == 4
    added, removed = table.diff(0, 1)
    assert added.count() == 0 and rows(removed, "id", "name") == [(1, "a"), (1, "b")]
    assert rows(table.change_feed(1), "change_type", "id", "name") == [("delete", 1, "a"), ("delete", 1, "b")]


def test_stored_files_are_adopted_in_place(spark, tmp_root):
    stored, table = f"{tmp_root}/stored", VersionedTable(spark, f"{tmp_root}/a table")
    batches = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (2, "b", 0), (None, None, 1), (3, "c", 1)], "id long, name string, batch_id long")
    write_batch_partition(batches.repartition(3), stored)
    assert table.adopt(stored, batches.schema) == 0
    write_batch_partition(spark.createDataFrame([(9, "later", 2)], batches.schema), stored)
    assert not (spark.sparkContext._jvm.java.io.File(f"{table.root}/rows")).exists()
    table = VersionedTable(spark, table.root)
    before = [(1, "a", 0), (1, "a", 0), (2, "b", 0), (3, "c", 1), (None, None, 1)]
    assert sorted(map(tuple, table.snapshot().select("id", "name", "batch_id").collect()), key=str) == sorted(before, key=str)
    assert table.snapshot().schema["batch_id"].dataType == batches.schema["batch_id"].dataType
    assert table.write(spark.createDataFrame([(2, "d", 5)], batches.schema)) == 1
    assert table.delete(spark.createDataFrame([("b",), ("c",)], "name string")) == 2
    assert table.update_where(F.col("id") == 1, {"name": F.lit("x")}) == 3
    left = [(1, "x", 0), (1, "x", 0), (2, "d", 5), (None, None, 1)]
    assert sorted(map(tuple, table.snapshot().select("id", "name", "batch_id").collect()), key=str) == sorted(left, key=str)
    assert table.snapshot(0).count() == 5
    assert [r["rows_inserted"] for r in table.history().collect()] == [0, 0, 1, 5]
    with pytest.raises(ValueError):
        table.adopt(stored, batches.schema)


def test_undo_keeps_the_updates_of_others(spark, tmp_root):
    table = VersionedTable(spark, tmp_root)
    table.write(spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3)], "id long, name string, year int"))
    # Updates 1, 3, 5 and 6 are to be undone; 2 was replaced by 3, and 4 came after 1. Update 6 changed nothing.
    updates = [(1, 1, "year", "7"), (2, 2, "name", "x"), (3, 2, "name", "y"), (4, 1, "year", "8"), (5, 3, "name", "z"), (6, 3, "year", "3")]
    table.update_by_key(spark.createDataFrame(updates, "op long, k long, c string, v string"), ["op"], "op", "k", "c", "v")
    bad = spark.createDataFrame([(1,), (3,), (5,), (6,)], "op_id long")
    assert table.undo_updates(bad) == 7
    assert rows(table.snapshot(), "id", "year") == [(1, 8), (2, 2), (3, 3)]
    assert {r["id"]: r["name"] for r in table.snapshot().collect()} == {1: "a", 2: "x", 3: None}
    assert {r["id"]: r["name"] for r in table.snapshot(6).collect()} == {1: "a", 2: "y", 3: "z"}
    assert table.undo_updates(bad) is None


def test_compaction_sorts_rows_into_full_files(spark, tmp_root):
    batches, copy = f"{tmp_root}/bikes", f"{tmp_root}/compacted"

    def add(batch_id, ids):
        df = spark.createDataFrame([(i, f"{batch_id}-{n}") for n, i in enumerate(ids)], "id long, name string")
        write_batch_partition(df.withColumn("batch_id", F.lit(batch_id)), batches)

    def stored():
        return rows(read_compacted(spark, batches, copy), "id", "name", "batch_id")

    add(0, [5] * 12 + [1, 2, 3])
    add(1, [9, 8, 7, 5, 5, 1])
    before = stored()
    compact(spark, batches, copy, "id", ["name"], rows_per_file=4)
    assert stored() == before
    files = read_compacted(spark, batches, copy).groupBy(F.input_file_name()).agg(F.count("*"), F.min("id"), F.max("id")).collect()
    spans = sorted((r[2], r[3]) for r in files)
    assert sorted(r[1] for r in files) == [1, 4, 4, 4, 4, 4]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    add(2, [4, 5])
    later = stored()
    assert len(later) == len(before) + 2
    compact(spark, batches, copy, "id", ["name"], rows_per_file=100)
    assert stored() == later


@pytest.mark.parametrize(
    "bike_id,number",
    [('"12"', 12), ('"007"', 7), ('"12 "', None), ('"12\\n"', None), ('""', None), ('"-3"', None), ("null", None),
     ('"9223372036854775807"', 2**63 - 1), ('"9223372036854775808"', None), ('["12"]', None), ('{"id": "12"}', None)],
)
def test_ids_spelled_as_text(spark, bike_id, number):
    df = spark.createDataFrame([('{"bike": {"id": %s}}' % bike_id,)], "raw string")
    assert df.select(spelled_id(F.col("raw"))).first()[0] == number


def test_a_repair_that_failed_can_be_repeated(spark, tmp_root, monkeypatch):
    # Messages made up for this test.
    bodies = [
        '{"bike": {"id": 1, "components": [{"id": 4}]}}',
        '{"bike": {"id": "2", "title": "t", "components": [{"id": 5}, {"id": 6}], "stolen_record": {"id": 8}}}',
        '{"bike": {"id": "x"}}',
        '{"bike": {"id": "3"',
        None,
    ]
    feed = spark.createDataFrame(
        [(0, n, None if b is None else bytearray(b.encode())) for n, b in enumerate(bodies)], "partition int, offset long, value binary"
    ).withColumn("ts", F.timestamp_seconds(F.col("offset")))
    tables = {}
    for name in TABLES:
        key = {"bikes": "id", "rejects": "offset"}.get(name, "bike_id")
        tables[name] = VersionedTable(spark, f"{tmp_root}/{name}", key=key)
        tables[name].write(stamp_batch(tables_of(decoded_records(feed))[name], 0, None))

    def fail(matching):
        raise OSError("storage is away")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(tables["rejects"], "delete", fail)
        repair_rejects(tables)
    repair_rejects(tables)
    versions = {name: t.last_version() for name, t in tables.items()}
    repair_rejects(tables)
    assert versions == {name: t.last_version() for name, t in tables.items()}
    assert rows(tables["bikes"].snapshot(), "offset", "id") == [(0, 1), (1, 2)]
    assert rows(tables["components"].snapshot(), "bike_id", "pos", "id") == [(1, 0, 4), (2, 0, 5), (2, 1, 6)]
    assert rows(tables["theft_records"].snapshot(), "bike_id", "id") == [(2, 8)]
    assert rows(tables["rejects"].snapshot(), "offset", "reason") == [(2, "no_entity"), (3, "malformed"), (4, "malformed")]
    remove_bikes(tables, spark.createDataFrame([(2,)], "id long"))
    assert [tables[n].snapshot().count() for n in ("bikes", "components", "theft_records")] == [1, 1, 0]
