"""Latest state, versions, connected components, quantiles and approximate counts
against brute-force Python over small rows built here (made up for the tests)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from velocast.functions.geo import haversine_km
from velocast.functions.text import normalize_serial, strip_ws
from velocast.functions.time import epoch_month, utc_date, utc_hour
from velocast.operators.graph import connected_components
from velocast.operators.reports import approx_quantiles, grouped_report, top_k
from velocast.operators.state import consecutive_versions, distinct_versions, latest_state

SCHEMA = "partition int, offset bigint, ts timestamp, id bigint, registration_updated_at bigint, status string"


def sample_rows(seed=3, n=80):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        rows.append((
            rng.choice([0, 1]), i, base + dt.timedelta(hours=rng.choice([0, 1, 2])),
            rng.choice([1, 1, 1, 1, 2, 3]), rng.choice([None, 10, 20, 20, 30]),
            rng.choice(["stolen", "found", None]),
        ))
    return rows


def test_latest_state_matches_sort(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: (r["partition"], r["offset"]) for r in latest_state(df, ["status"]).collect()}

    def key(r):
        return (r[4] is not None, r[4] if r[4] is not None else 0, r[2], r[0], r[1])

    want = {}
    for r in rows:
        if r[3] not in want or key(r) > key(want[r[3]]):
            want[r[3]] = r
    assert got == {k: (v[0], v[1]) for k, v in want.items()}


def test_distinct_and_consecutive_versions(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    dv = {(r["id"], r["registration_updated_at"]): (r["offset"], r["copies"]) for r in distinct_versions(df, ["status"]).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[3], r[4]), []).append(r)
    assert set(dv) == set(groups)
    for k, g in groups.items():
        first = min(g, key=lambda r: (r[2], r[0], r[1]))
        assert dv[k] == (first[1], len(g))
    pairs = consecutive_versions(df, ["status"]).collect()
    n_expected = sum(max(0, len({r[4] for r in rows if r[3] == i and r[4] is not None}) - 1) for i in {r[3] for r in rows})
    assert len(pairs) == n_expected


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 40), rng.choice(["A", "B", "C", "D", "E", "F", "G", "H", None])) for _ in range(60)]
    edges += [(100, "Z"), (101, "Z"), (101, "Y"), (102, "Y")]  # a chain across two keys
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in connected_components(
        spark.createDataFrame(edges, "id bigint, key string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, k in edges:
        if k is not None:
            by_key.setdefault(k, set()).add(i)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    comps = {}
    for ids in by_key.values():
        if len(ids) > 1:
            for i in ids:
                comps.setdefault(find(i), set()).add(i)
    want = {i: (min(c), len(c)) for c in comps.values() for i in c}
    assert got == want
    assert got[100] == (100, 3) and got[102] == (100, 3)


def test_quantiles_rank_rule(spark):
    vals = [random.Random(1).randint(-500, 5000) for _ in range(2000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in vals], "x bigint")
    out = approx_quantiles(df, "x", [0.5, 0.9, 0.99], "v").collect()
    data = sorted(v for v in vals if v is not None)
    n = len(data)
    for r in out:
        assert r["n"] == n
        lo = sum(1 for v in data if v < r["v"])
        hi = sum(1 for v in data if v <= r["v"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_of_nothing(spark):
    out = approx_quantiles(spark.createDataFrame([(None,)], "x bigint"), "x", [0.5], "v").collect()
    assert len(out) == 1 and out[0]["n"] == 0 and out[0]["v"] is None


def test_grouped_report_keeps_null_groups(spark):
    df = spark.createDataFrame([("Bike", 2001), ("Bike", None), (None, None), ("bike ", 2001)], "t string, y int")
    got = {(r["dimension"], r["value"]): r["records"] for r in grouped_report(df, ["t", "y"]).collect()}
    assert got == {("total", None): 4, ("t", "Bike"): 2, ("t", None): 1, ("t", "bike "): 1,
                   ("y", "2001"): 2, ("y", None): 2}


def test_top_k_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "k string, n long")
    got = [(r["rank"], r["k"]) for r in top_k(df, [F.desc("n"), F.asc("k")], 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_text_and_geo_helpers(spark):
    df = spark.createDataFrame([(" ab 12 ", "\tx y ")], "s string, t string")
    r = df.select(normalize_serial(F.col("s")).alias("n"), strip_ws(F.col("t")).alias("w"),
                  normalize_serial(F.lit(" unknown ")).alias("u")).first()
    assert r["n"] == "AB12" and r["w"] == "x y" and r["u"] is None
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()["d"]
    assert abs(d - 111.19492664455873) < 1e-6


def test_time_helpers_are_utc_and_null_safe(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 1, 30, tzinfo=dt.timezone.utc), 1772328600), (None, None)],
                                   "ts timestamp, s bigint")
        rows = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h"),
                         epoch_month(F.col("s")).alias("m")).collect()
        assert rows[0]["d"] == dt.date(2026, 3, 1) and rows[0]["m"] == "2026-03"
        assert rows[0]["h"].astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2026, 3, 1, 1, 0)
        assert rows[1]["d"] is None and rows[1]["h"] is None and rows[1]["m"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_counts_agree_with_grouped_report(spark):
    from velocast.operators.reports import count_by, count_records

    df = spark.createDataFrame([("Bike", 2001), ("Bike", None), (None, None)], "type_of_cycle string, year int")
    report = {(r["dimension"], r["value"]): r["records"] for r in grouped_report(df, ["type_of_cycle", "year"]).collect()}
    assert count_records(df).first()["records"] == report[("total", None)]
    by_type = {r["type_of_cycle"]: r["records"] for r in count_by(df, "type_of_cycle").collect()}
    assert by_type == {k[1]: v for k, v in report.items() if k[0] == "type_of_cycle"}
