"""Decoding, validity, rejects and child tables on small records built here.

All records below are made up for the tests: invented bikes, serials and places,
and deliberately broken JSON bodies.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from velocast.operators.children import extract_components, extract_images, extract_theft_records
from velocast.operators.decode import bikes_of, decode_feed, decode_messages, rejects_of, valid_bikes
from velocast.schemas import BIKE_KEYS, NESTED_BIKE_SCHEMA, TOPIC_RECORD

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def full_bike(i=1, **over):
    bike = {
        "date_stolen": 1700000000, "description": "Blue city bike", "frame_colors": ["Blue", "Grey, silver"],
        "frame_model": "Model X", "id": i, "is_stock_img": False, "large_img": "https://img.example/l.jpg",
        "location_found": None, "manufacturer_name": "Acme", "external_id": 77, "registry_name": "extra",
        "registry_url": "https://reg.example", "serial": "AB 123", "status": "stolen", "stolen": True,
        "stolen_coordinates": [52.5, 13.25], "stolen_location": "Sometown", "thumb": "t.jpg", "title": "2010 Acme",
        "url": "https://reg.example/b/1", "year": 2010, "registration_created_at": 1690000000,
        "registration_updated_at": 1700000100, "api_url": "https://api.example/b/1", "manufacturer_id": 9,
        "paint_description": "", "name": "My bike", "frame_size": "M", "rear_tire_narrow": True,
        "front_tire_narrow": False, "type_of_cycle": "Bike", "test_bike": False, "rear_wheel_size_iso_bsd": "622",
        "front_wheel_size_iso_bsd": "622", "handlebar_type_slug": "flat", "frame_material_slug": "steel",
        "front_gear_type_slug": "1", "rear_gear_type_slug": "8", "extra_registration_number": "X1",
        "additional_registration": "Y2",
        "stolen_record": {"date_stolen": 1700000000, "location": "Sometown", "latitude": 52.5, "longitude": 13.25,
                          "theft_description": "Cut lock", "locking_description": "U-lock",
                          "lock_defeat_description": "Cut", "police_report_number": "PR-1",
                          "police_report_department": "Dept", "created_at": 1700003600, "create_open311": False,
                          "id": 1000001},
        "public_images": [{"name": "a", "full": "f", "large": "l", "medium": "m", "thumb": "t", "id": 11}],
        "components": [{"id": 5, "description": "saddle", "serial_number": "SN-9Q", "component_type": "saddle",
                        "component_group": "Frame", "rear": None, "front": True, "manufacturer_name": "Sad",
                        "model_name": "S1", "year": 2011},
                       {"id": 6, "serial_number": 12345, "component_type": "wheel"}],
    }
    bike.update(over)
    return bike


def records(spark, values):
    rows = []
    for off, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode("utf-8")
        elif isinstance(v, str):
            v = v.encode("utf-8")
        rows.append((0, off, TS, None, v, "t"))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_full_record_keeps_42_columns_in_order(spark):
    df = decode_messages(records(spark, [{"bike": full_bike()}]))
    assert df.columns == ["partition", "offset", *BIKE_KEYS]
    r = df.first()
    assert r["frame_colors"] == ["Blue", "Grey, silver"]
    assert r["year"] == 2010 and r["stolen"] is True and r["external_id"] == 77
    assert r["paint_description"] == ""
    assert json.loads(r["stolen_record"])["theft_description"] == "Cut lock"
    assert [json.loads(x)["id"] for x in r["components"]] == [5, 6]


def test_missing_null_empty_and_wrong_types(spark):
    b = full_bike(year="nineteen", frame_model=None, description="")
    del b["serial"]
    r = decode_messages(records(spark, [{"bike": b}])).first()
    assert r["year"] is None and r["frame_model"] is None and r["serial"] is None
    assert r["description"] == "" and r["id"] == 1


def test_unicode_raw_and_escaped_decode_alike(spark):
    raw = '{"bike":{"id":1,"description":"Fahrrad gestohlen – Straße 東京 🚲"}}'
    esc = json.dumps({"bike": {"id": 1, "description": "Fahrrad gestohlen – Straße 東京 🚲"}}, ensure_ascii=True)
    rows = decode_messages(records(spark, [raw, esc])).orderBy("offset").collect()
    assert rows[0]["description"] == rows[1]["description"] == "Fahrrad gestohlen – Straße 東京 🚲"


def test_validity_and_reject_reasons(spark):
    values = [
        {"bike": full_bike(1)},
        '{"bike":{"id":2,"description":"cut sho',  # truncated JSON
        "",
        None,
        '{"error":"Not found"}',
        {"bike": full_bike("3")},  # id as a JSON string
        {"bike": full_bike(4.5)},  # id not an integer
        b"\xff\xfe{}",  # not UTF-8
        '{"bike": [1, 2]}',
        '  {"bike":{"id":9}}\n',
    ]
    d = decode_feed(records(spark, values), carry=("partition", "offset")).persist()
    valid = {r["offset"] for r in d.where("valid").collect()}
    assert valid == {0, 9}
    rej = {r["offset"]: (r["reason"], r["raw"]) for r in rejects_of(d).collect()}
    assert rej[1][0] == "malformed" and rej[2][0] == "malformed" and rej[3] == ("malformed", None)
    assert rej[4] == ("no_entity", '{"error":"Not found"}')
    assert rej[5][0] == "no_entity" and rej[6][0] == "no_entity" and rej[8][0] == "no_entity"
    assert rej[7][0] == "malformed" and "�" in rej[7][1]
    assert set(rej) | valid == set(range(len(values)))
    # A bike whose id is not an integer keeps its other fields in the raw decode.
    r5 = decode_messages(records(spark, values)).where("offset = 5").first()
    assert r5["id"] is None and r5["serial"] == "AB 123"
    d.unpersist()


def test_valid_bikes_parses_once(spark):
    import contextlib
    import io

    df = valid_bikes(records(spark, [{"bike": full_bike()}]), keep=["year"]).where("year > 2000")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue().split("\n\n(1)")[0]
    assert plan.count("Generate") == 1
    details = buf.getvalue()
    assert details.count("from_json(") == 1, details


def test_child_tables(spark):
    no_record = full_bike(2, stolen_record=None, public_images=[], components=None)
    feed = records(spark, [{"bike": full_bike(1)}, {"bike": no_record}, {"bike": full_bike(1)}])
    valid = decode_feed(feed, carry=("partition", "offset")).where("valid")
    theft = extract_theft_records(valid).orderBy("offset").collect()
    assert [(r["offset"], r["bike_id"], r["id"], r["theft_description"]) for r in theft] == [
        (0, 1, 1000001, "Cut lock"), (2, 1, 1000001, "Cut lock")]
    images = extract_images(valid).collect()
    assert len(images) == 2 and images[0]["medium"] == "m" and images[0]["pos"] == 0
    comps = extract_components(valid).where("offset = 0").orderBy("pos").collect()
    assert [c["serial_number"] for c in comps] == ["SN-9Q", "12345"]
    assert comps[0]["front"] == "true" and comps[0]["year"] == 2011 and comps[1]["description"] is None


def test_bikes_table_has_scalar_keys_only(spark):
    d = decode_feed(records(spark, [{"bike": full_bike()}]), carry=("partition", "offset"))
    cols = bikes_of(d).columns
    assert "stolen_record" not in cols and "components" not in cols and len(cols) == 2 + 39


def test_nested_schema_keeps_registry_name_and_medium(spark):
    df = records(spark, [{"bike": full_bike()}]).select(
        F.from_json(F.col("value").cast("string"), NESTED_BIKE_SCHEMA).alias("e"))
    r = df.select("e.bike.*").first()
    assert r["registry_name"] == "extra"
    assert r["public_images"][0]["medium"] == "m"
    assert r["components"][0]["serial_number"] == "SN-9Q"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_counts_match_rejects(spark, data_dir, folder):
    from velocast.plans.common import feed

    d = decode_feed(feed(spark, f"{data_dir}/{folder}"), carry=("partition", "offset")).persist()
    total = d.count()
    assert d.where("valid").count() + rejects_of(d).count() == total
    d.unpersist()


def test_nested_decode_and_key_filter(spark):
    from velocast.operators.decode import decode_nested, filter_by_key

    feed = records(spark, [{"bike": full_bike(1)}, {"bike": full_bike(2)}, "not json"])
    nested = decode_nested(feed)
    r = filter_by_key(nested.select("offset", "bike.*"), "id", 2).collect()
    assert len(r) == 1 and r[0]["stolen_record"]["theft_description"] == "Cut lock"
    assert r[0]["components"][1]["serial_number"] == "12345"
    assert filter_by_key(nested.select("offset", "bike.*"), "id", None).count() == 0


def test_containers_in_string_fields_read_as_null(spark):
    b = full_bike(description={"nested": 1}, serial=["A", "B"], frame_model="{not an object", name=12.5, status=True)
    b["components"] = [{"id": 1, "serial_number": {"x": 1}, "description": "[bracketed text]", "rear": 7}]
    b["stolen_record"]["location"] = ["made-up", "list"]
    feed = records(spark, [{"bike": b}])
    r = decode_messages(feed).first()
    assert r["description"] is None and r["serial"] is None
    assert r["frame_model"] == "{not an object" and r["name"] == "12.5" and r["status"] == "true"
    assert json.loads(r["stolen_record"])["id"] == 1000001
    valid = decode_feed(feed, carry=("partition", "offset")).where("valid")
    c = extract_components(valid).first()
    assert c["serial_number"] is None and c["description"] == "[bracketed text]" and c["rear"] == "7"
    assert extract_theft_records(valid).first()["location"] is None
    assert valid_bikes(feed, keep=["description", "frame_model"]).first()["description"] is None


def test_json_folder_scan_and_stream(spark, tmp_root):
    from velocast.sources.jsonfolder import json_scan, json_stream

    # Made-up message lines: a good one, a truncated one, an error body and blank lines.
    lines = [json.dumps({"bike": full_bike(1, description={"x": 1})}), '{"bike":{"id":2,"ser', "",
             '{"error":"Not found"}', "", json.dumps({"bike": full_bike(3)})]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{tmp_root}/in")
    rows = json_scan(spark, f"{tmp_root}/in").collect()
    assert len(rows) == 4 and len(rows[0]) == 42
    ids = sorted((r["id"] for r in rows), key=lambda v: (v is None, v))
    assert ids == [1, 3, None, None]
    assert [r["description"] for r in rows if r["id"] == 1] == [None]
    q = (json_stream(spark, f"{tmp_root}/in").writeStream.format("memory").queryName("json_lines_test")
         .option("checkpointLocation", f"{tmp_root}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("json_lines_test").count() == 4


def test_trailing_text_after_a_value_is_malformed(spark):
    values = ['{"bike":{"id":3}} x', '{"bike":{"id":4}}\n\t ', '[1] tail', '"open', '{"error":"Not found"}  ']
    d = decode_feed(records(spark, values), carry=("partition", "offset")).persist()
    assert {r["offset"] for r in d.where("valid").collect()} == {1}
    rej = {r["offset"]: r["reason"] for r in rejects_of(d).collect()}
    assert rej == {0: "malformed", 2: "malformed", 3: "malformed", 4: "no_entity"}
    assert decode_messages(records(spark, values)).where("offset = 0").first()["id"] is None
    d.unpersist()
