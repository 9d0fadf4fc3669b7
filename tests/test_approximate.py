"""Approximate queries against exact answers computed from the same tables."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from velocast.plans import current, feeder


def exact_valid_ids_by_day(path):
    table = pq.read_table(path, columns=["ts", "value"]).to_pylist()
    days = {}
    for row in table:
        v = row["value"]
        try:
            doc = json.loads(v.decode("utf-8")) if v else None
        except (UnicodeDecodeError, ValueError):
            continue
        bike = doc.get("bike") if isinstance(doc, dict) else None
        if not isinstance(bike, dict) or type(bike.get("id")) is not int:
            continue
        day = row["ts"].astimezone(dt.timezone.utc).date()
        days.setdefault(day, []).append(bike["id"])
    return days


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_bikes_daily(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = exact_valid_ids_by_day(f"{base}/bike_feed.parquet")
    got = {r["day"]: r for r in current.approx_distinct_bikes_daily(spark, base).collect()}
    assert set(got) == set(exact)
    close = 0
    for day, ids in exact.items():
        r = got[day]
        assert r["records"] == len(ids)
        assert r["approx_bikes"] <= r["records"]
        close += abs(r["approx_bikes"] - len(set(ids))) <= 0.05 * len(set(ids))
    assert close >= 0.95 * len(exact)


def rank_ok(values, q, v):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_fetch_latency_quantiles(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{base}/detail_fetches.parquet").to_pylist()
    seen = {tuple(sorted(r.items())) for r in rows}
    values = sorted(dict(r)["elapsed_ms"] for r in seen
                    if dict(r)["status"] is not None and dict(r)["elapsed_ms"] is not None)
    out = feeder.fetch_latency_quantiles(spark, base).collect()
    assert sorted(r["q"] for r in out) == [0.5, 0.9, 0.99]
    for r in out:
        assert r["n"] == len(values) and r["elapsed_ms"] in values and rank_ok(values, r["q"], r["elapsed_ms"])


def test_report_delay_quantiles(spark, data_dir):
    from pyspark.sql import functions as F

    from velocast.plans.current import _latest, _theft

    base = f"{data_dir}/sf0.01"
    cur = _latest(spark, base, ["stolen_record"])
    t = _theft(keep=["date_stolen", "created_at"])
    delays = sorted(
        r["d"] for r in cur.select((t.getField("created_at") - t.getField("date_stolen")).alias("d")).where(
            F.col("d").isNotNull()).collect()
    )
    out = current.report_delay_quantiles(spark, base).collect()
    for r in out:
        assert r["n"] == len(delays) and rank_ok(delays, r["q"], r["delay_s"])
