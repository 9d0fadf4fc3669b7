"""Messages kept as VARIANT: nested values equal the child tables, and undeclared fields stay readable."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.decode import decode_nested
from velocast.operators.documents import stored, typed
from velocast.plans import ingest


def rows(df, columns):
    return Counter(str([r[c] for c in columns]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nested_values_equal_the_ingested_tables(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    bikes = ingest.typed_bikes(spark, base)
    key = ["partition", "offset", F.col("id").alias("bike_id")]
    thefts = bikes.where("stolen_record IS NOT NULL").select(*key, "stolen_record.*")
    parts = {"theft_records": thefts}
    for table, column in (("images", "public_images"), ("components", "components")):
        parts[table] = bikes.select(*key, F.posexplode(column).alias("pos", "e")).where("e IS NOT NULL").select("partition", "offset", "bike_id", "pos", "e.*")
    parts["bikes"] = bikes
    for table, got in parts.items():
        want = ingest.ingest_table(spark, base, table)
        columns = [c for c in want.columns if c not in ("batch_id", "loaded_at")]
        assert rows(got, columns) == rows(want, columns), table


def test_values_of_other_json_types_are_null(spark, tmp_root):
    # Made-up messages: a field that no schema declares, wrong types, and records that hold no bike.
    bike = {
        "id": 7, "year": "1999", "serial": {"a": 1}, "name": 12.5, "status": True, "stolen": "true", "colour_code": {"ral": [3020]},
        "stolen_record": "{not an object", "components": ['{"id": 1}', {"id": 2, "year": 2**40, "serial_number": ["x"]}, None],
    }
    values = [json.dumps({"bike": bike}), '{"bike": {"id": "7"}}', '{"bike": [1]}', "{}", "", '{"bike": {"id": 1}} 2', None]
    feed = spark.createDataFrame([(0, i, None if v is None else v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    stored(feed, ("partition", "offset")).write.parquet(f"{tmp_root}/documents")
    kept = spark.read.parquet(f"{tmp_root}/documents")
    assert [(r["offset"], r["id"]) for r in kept.select("offset", "id").collect()] == [(0, 7)]
    assert kept.select(typed(F.col("bike"), T.ArrayType(T.IntegerType()), "$.colour_code.ral")).first()[0] == [3020]

    nested = {r["offset"]: r["bike"] for r in decode_nested(feed).collect()}
    assert len(nested) == len(values) and [i for i, b in nested.items() if b] == [0, 1]
    b = nested[0]
    assert (b["year"], b["serial"], b["name"], b["status"], b["stolen"], b["stolen_record"]) == (None, None, "12.5", "true", None, None)
    assert [c and (c["id"], c["year"], c["serial_number"]) for c in b["components"]] == [None, (2, None, None), None]
