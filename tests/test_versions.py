"""The versioned table against a plain list model: every version, diffs and change feed."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from velocast.operators.versions import UnknownVersionError, VersionedTable
from velocast.plans.versions import apply_bike_edits, edit_audit_trail, edit_outcomes

SCHEMA = "partition int, offset bigint, id bigint, name string, year int, stolen boolean"
COLS = ["name", "year", "stolen"]


def model_value(col, text):
    if text is None:
        return None
    if col == "year":
        return int(text)
    if col == "stolen":
        return text.lower() == "true"
    return text


def build(spark, root, seed=7, n_rows=30, n_updates=15):
    rng = random.Random(seed)
    rows = []
    for off in range(n_rows):
        k = rng.choice([1, 1, 1, 2, 3, 4, 5])  # key 1 is hot
        rows.append((0, off, k, rng.choice(["a", "b", None, ""]), rng.choice([2001, None]), rng.choice([True, False, None])))
    updates = []
    for op in range(n_updates):
        col = rng.choice(COLS)
        val = {"name": rng.choice(["x", "y", None]), "year": rng.choice(["1999", "2020", None]),
               "stolen": rng.choice(["true", "FALSE", None])}[col]
        updates.append((op, rng.choice([1, 2, 3, 9]), col, val))  # key 9 matches nothing
    table = VersionedTable(spark, root, key="id")
    table.write(spark.createDataFrame(rows, SCHEMA))
    applied = table.update_by_key(
        spark.createDataFrame(updates, "op long, k long, col string, val string"), ["op"], "op", "k", "col", "val"
    ).collect()
    # The model: one snapshot per version.
    snaps = [[dict(zip(["partition", "offset", "id", *COLS], r)) for r in rows]]
    for op, k, col, val in updates:
        if not any(r["id"] == k for r in snaps[-1]):
            continue
        nxt = [dict(r) for r in snaps[-1]]
        for r in nxt:
            if r["id"] == k:
                r[col] = model_value(col, val)
        snaps.append(nxt)
    return table, snaps, applied, updates


def as_set(rows):
    return sorted(tuple(r[c] for c in ["partition", "offset", "id", *COLS]) for r in rows)


def test_every_version_matches_model(spark, tmp_root):
    table, snaps, applied, updates = build(spark, tmp_root)
    assert table.last_version() == len(snaps) - 1
    assert len(applied) == len(snaps) - 1
    for v, snap in enumerate(snaps):
        got = table.snapshot(v).select("partition", "offset", "id", *COLS).collect()
        assert as_set([r.asDict() for r in got]) == as_set(snap), f"version {v}"


def test_history_counts(spark, tmp_root):
    table, snaps, applied, updates = build(spark, tmp_root)
    hist = table.history().collect()
    assert [h["version"] for h in hist] == list(range(len(snaps) - 1, -1, -1))
    assert hist[-1]["operation"] == "write" and hist[-1]["rows_inserted"] == 30
    by_v = {h["version"]: h for h in hist}
    key_of = {op: k for op, k, _c, _v in updates}
    for a in applied:
        expected = sum(1 for r in snaps[0] if r["id"] == key_of[a["op"]])
        assert by_v[a["version"]]["rows_updated"] == a["rows_updated"] == expected
        assert by_v[a["version"]]["op_id"] == a["op"]


def test_diffs_match_model(spark, tmp_root):
    table, snaps, _, _ = build(spark, tmp_root)
    last = len(snaps) - 1
    for a, b in [(0, 1), (0, last), (1, min(3, last)), (last - 1, last)]:
        added, removed = table.diff(a, b)
        sa = set(as_set(snaps[a]))
        sb = set(as_set(snaps[b]))
        cols = ["partition", "offset", "id", *COLS]
        assert sorted(tuple(r[c] for c in cols) for r in added.collect()) == sorted(sb - sa)
        assert sorted(tuple(r[c] for c in cols) for r in removed.collect()) == sorted(sa - sb)


def test_change_feed_matches_model(spark, tmp_root):
    table, snaps, applied, _ = build(spark, tmp_root)
    feed = table.change_feed(0, table.last_version()).collect()
    inserts = [r for r in feed if r["change_type"] == "insert"]
    assert len(inserts) == len(snaps[0])
    for v in range(1, len(snaps)):
        pre = [r.asDict() for r in feed if r["change_type"] == "update_preimage" and r["commit_version"] == v]
        post = [r.asDict() for r in feed if r["change_type"] == "update_postimage" and r["commit_version"] == v]
        touched = {r["offset"] for r in post}
        assert as_set(pre) == as_set([r for r in snaps[v - 1] if r["offset"] in touched])
        assert as_set(post) == as_set([r for r in snaps[v] if r["offset"] in touched])
        assert len(pre) == len(post) > 0


def test_failed_update_stays_unseen_and_later_rows_keep_their_values(spark, tmp_root, monkeypatch):
    """A made-up failure before the commit, then an insert, an update and another insert."""
    table = VersionedTable(spark, tmp_root, key="id")
    updates = "op long, k long, col string, val string"
    table.write(spark.createDataFrame([(0, 0, 1, "a", 2000, None)], SCHEMA))

    def fail(*args):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(table, "_commit", fail)
        with pytest.raises(RuntimeError):
            table.update_by_key(spark.createDataFrame([(0, 1, "name", "lost")], updates), ["op"], "op", "k", "col", "val")
        with pytest.raises(RuntimeError):
            table.write(spark.createDataFrame([(0, 9, 1, "lost", None, None)], SCHEMA))
    assert [r["name"] for r in table.snapshot().collect()] == ["a"]
    table.write(spark.createDataFrame([(0, 1, 1, "b", None, None)], SCHEMA))
    table.update_by_key(spark.createDataFrame([(1, 1, "name", "c")], updates), ["op"], "op", "k", "col", "val")
    table.write(spark.createDataFrame([(0, 2, 1, "d", None, None)], SCHEMA))
    table.update_by_key(spark.createDataFrame([(2, 1, "year", "1999")], updates), ["op"], "op", "k", "col", "val")
    assert {(r["offset"], r["name"], r["year"]) for r in table.snapshot().collect()} == {(0, "c", 1999), (1, "c", 1999), (2, "d", 1999)}
    feed = {(r["commit_version"], r["change_type"][:10], r["offset"]): (r["name"], r["year"]) for r in table.change_feed().collect()}
    assert feed == {
        (0, "insert", 0): ("a", 2000), (1, "insert", 1): ("b", None), (3, "insert", 2): ("d", None),
        (2, "update_pre", 0): ("a", 2000), (2, "update_pos", 0): ("c", 2000),
        (2, "update_pre", 1): ("b", None), (2, "update_pos", 1): ("c", None),
        (4, "update_pre", 0): ("c", 2000), (4, "update_pos", 0): ("c", 1999),
        (4, "update_pre", 1): ("c", None), (4, "update_pos", 1): ("c", 1999),
        (4, "update_pre", 2): ("d", None), (4, "update_pos", 2): ("d", 1999),
    }
    empty = VersionedTable(spark, f"{tmp_root}/empty", key="id")
    empty.write(spark.createDataFrame([], SCHEMA))
    assert empty.snapshot().count() == 0 and empty.change_feed().count() == 0


def test_audit_trail_chains_and_matches_row_counts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    trail = edit_audit_trail(spark, base).collect()
    applied = {r["edit_id"]: r["rows_updated"] for r in apply_bike_edits(spark, base).where("outcome = 'applied'").collect()}
    assert Counter(r["edit_id"] for r in trail) == applied
    value = {}
    for r in sorted(trail, key=lambda r: r["version"]):
        at = (r["partition"], r["offset"], r["field"])
        assert value.get(at, r["old_value"]) == r["old_value"]
        value[at] = r["new_value"]


def test_unknown_version_and_no_match(spark, tmp_root):
    table = VersionedTable(spark, tmp_root, key="id")
    with pytest.raises(UnknownVersionError):
        table.snapshot(0)
    table.write(spark.createDataFrame([(0, 0, 1, "a", None, None)], SCHEMA))
    with pytest.raises(UnknownVersionError):
        table.snapshot(1)
    out = table.update_by_key(
        spark.createDataFrame([(0, 42, "name", "z")], "op long, k long, col string, val string"), ["op"], "op", "k", "col", "val"
    )
    assert out.count() == 0 and table.last_version() == 0


def test_edit_validation(spark):
    # Made-up edit requests, including misspelt fields and invalid values.
    edits = spark.createDataFrame(
        [
            (1, 10, "year", "2001", None), (2, 10, "year", "n/a", None), (3, 10, "YEAR", "2001", None),
            (4, 10, " status", "x", None), (5, 10, "stolen", "TRUE", None), (6, 10, "stolen", "yes", None),
            (7, 10, "year", None, None), (8, 10, "colour", "red", None), (8, 10, "colour", "red", None),
            (9, 10, "year", "99999999999", None),
        ],
        "edit_id long, bike_id long, field string, new_value string, requested_at timestamp",
    )
    got = {r["edit_id"]: r["_check"] for r in edit_outcomes(edits).collect()}
    assert got == {1: None, 2: "bad_value", 3: "unknown_field", 4: "unknown_field", 5: None,
                   6: "bad_value", 7: None, 8: "unknown_field", 9: "bad_value"}


def test_apply_bike_edits_versions(spark, data_dir):
    out = apply_bike_edits(spark, f"{data_dir}/sf0.01")
    rows = out.collect()
    versions = sorted(r["version"] for r in rows if r["outcome"] == "applied")
    assert versions == list(range(1, len(versions) + 1))
    assert all(r["rows_updated"] == 0 and r["version"] is None for r in rows if r["outcome"] != "applied")
    assert out.select("edit_id").distinct().count() == len(rows)


def test_conditional_update_between_updates_by_key(spark, tmp_root):
    table = VersionedTable(spark, tmp_root, key="id")
    rows = [(0, 0, 1, " a", 2001, True), (0, 1, 1, "b", None, None), (0, 2, 2, None, 1999, False)]
    table.write(spark.createDataFrame(rows, SCHEMA))

    def set_name(op, key, name):
        edit = spark.createDataFrame([(op, key, "name", name)], "op long, k long, col string, val string")
        table.update_by_key(edit, ["op"], "op", "k", "col", "val")

    set_name(1, 2, " c ")
    older = F.col("year") < 2005
    assert table.update_where(older, {"name": F.trim("name"), "year": F.col("year") + 10}) == 2
    assert table.update_where(F.col("name").startswith(" "), {"name": F.trim("name")}) is None
    set_name(3, 1, "d")
    states = [sorted(tuple(r[c] for c in ["offset", "name", "year"]) for r in table.snapshot(v).collect()) for v in range(4)]
    assert states == [
        [(0, " a", 2001), (1, "b", None), (2, None, 1999)],
        [(0, " a", 2001), (1, "b", None), (2, " c ", 1999)],
        [(0, "a", 2011), (1, "b", None), (2, "c", 2009)],
        [(0, "d", 2011), (1, "d", None), (2, "c", 2009)],
    ]
    assert [r["rows_updated"] for r in table.history().orderBy("version").collect()] == [0, 1, 2, 2]
    feed = table.change_feed(1).orderBy("commit_version", "offset", F.desc("change_type")).collect()
    assert [(r["commit_version"], r["offset"], r["change_type"][7:], r["name"], r["year"]) for r in feed] == [
        (1, 2, "preimage", None, 1999), (1, 2, "postimage", " c ", 1999),
        (2, 0, "preimage", " a", 2001), (2, 0, "postimage", "a", 2011),
        (2, 2, "preimage", " c ", 1999), (2, 2, "postimage", "c", 2009),
        (3, 0, "preimage", "a", 2011), (3, 0, "postimage", "d", 2011),
        (3, 1, "preimage", "b", None), (3, 1, "postimage", "d", None),
    ]
    with pytest.raises(ValueError):
        table.update_where(older, {"id": F.lit(1)})


def _equal_rows_updated_three_times(spark, root):
    table = VersionedTable(spark, root, key="id")
    table.write(spark.createDataFrame([(0, n, 1, "a", 2000, None) for n in range(20)], SCHEMA))
    updates = [(0, 1, "year", "1999"), (1, 1, "name", "b"), (2, 1, "year", None)]
    table.update_by_key(spark.createDataFrame(updates, "op long, k long, col string, val string"), ["op"], "op", "k", "col", "val")
    return table


def test_changes_of_some_columns_take_equal_rows_together(spark, tmp_root):
    feed = _equal_rows_updated_three_times(spark, tmp_root).change_feed(1, None, ["year"])
    assert sorted(feed.select("commit_version", "change_type", "id", F.coalesce("year", F.lit(0)), "rows").collect()) == [
        (1, "update_postimage", 1, 1999, 20),
        (1, "update_preimage", 1, 2000, 20),
        (3, "update_postimage", 1, 0, 20),
        (3, "update_preimage", 1, 1999, 20),
    ]


def test_updated_rows_carry_what_is_said_about_their_version(spark, tmp_root):
    about = spark.createDataFrame([(1, "ann"), (2, "bob")], "commit_version long, actor string")
    rows = _equal_rows_updated_three_times(spark, tmp_root).updated_rows(about=about)
    got = rows.groupBy("commit_version", "actor", "before.name", F.col("after.name").alias("new"), "after.year").count()
    assert sorted(map(tuple, got.collect())) == [(1, "ann", "a", "a", 1999, 20), (2, "bob", "a", "b", 1999, 20)]
