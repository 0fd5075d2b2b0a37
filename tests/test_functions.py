"""Column functions on hand-written rows, including odd ones."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.functions.cart import explode_cart, parse_cart
from shoplake.functions.clicks import decode_clicks, encode_clicks, flatten_clicks, is_json_object, malformed
from shoplake.functions.names import snake_case_names, to_snake_case
from shoplake.functions.product import brand_of, null_tokens, year_of
from shoplake.functions.times import to_local_time, wire_time_text


def test_snake_case():
    assert to_snake_case("productDisplayName") == "product_display_name"
    assert to_snake_case("customerID") == "customer_id"
    assert to_snake_case("HTTPCode") == "httpcode"
    assert to_snake_case("line1Text") == "line1text"
    assert to_snake_case("already_snake") == "already_snake"
    with pytest.raises(ValueError):
        snake_case_names(["fooBar", "foo_bar"])


def test_null_tokens_and_year(spark):
    df = spark.createDataFrame([("2012",), ("2012.0",), ("",), ("NA",), (None,), ("abc",), ("-3.7",), ("nan",)], "y string")
    got = [r[0] for r in df.select(year_of(null_tokens(F.col("y")))).collect()]
    assert got == [2012, 2012, 0, 0, 0, 0, -3, 0]
    kept = spark.createDataFrame([("a \"q\", b",), ("Na",)], "y string").select(null_tokens(F.col("y"))).collect()
    assert [r[0] for r in kept] == ['a "q", b', "Na"]


BRANDS = [
    ("Acme Blue Men Shirt", "Acme Blue"),
    ("Acme Blue Men's Watch", "Acme Blue"),
    ("Acme Blue Women Dress", "Acme"),
    ("Tiny Co GIRL'S Top", "Tiny Co"),
    ("Fresh Co Menthol Gel", "Fresh"),
    ("A B Kids Men X", "A B"),
    ("Men Only Cap", "Men"),
    ("Mentora Lane Mens Belt", "Mentora Lane"),
    ("Gayo Supply Teen Purple Flip Flops", "Gayo Supply"),
    ("Quiquiul  Unisex Olive Trousers\t", "Quiquiul"),
    ("Solo", "Solo"),
    ("   ", None),
    ("", None),
    (None, None),
]


def test_brand(spark):
    df = spark.createDataFrame([(n,) for n, _ in BRANDS], "name string")
    got = [r[0] for r in df.select(brand_of(F.col("name"))).collect()]
    assert got == [b for _, b in BRANDS]


def test_cart_parse_and_explode(spark):
    rows = [
        ("b1", "[{'product_id': 1, 'quantity': 2, 'item_price': 3}, {'product_id': 4, 'quantity': 1.0, 'item_price': 9}]"),
        ("b2", "[]"),
        ("b3", None),
        ("b4", "junk"),
        ("b5", "[{'product_id': 10"),
        ("b6", "[{'product_id': 7, 'quantity': None, 'item_price': 5}, {'product_id': 7, 'quantity': 2.5, 'item_price': 5}]"),
        ("b7", "{'product_id': 1, 'quantity': 2, 'item_price': 3}"),
        ("b8", '[{"product_id": 8, "item_price": 6}]'),
    ]
    df = spark.createDataFrame(rows, "booking_id string, cart string").select(
        "booking_id", parse_cart(F.col("cart")).alias("items"))
    lines = sorted(explode_cart(df, keep_position=True).collect(), key=lambda r: (r.booking_id, r.item_no or 0))
    got = [(r.booking_id, r.item_no, r.product_id, r.quantity, r.item_price) for r in lines]
    assert got == [
        ("b1", 1, 1, 2, 3), ("b1", 2, 4, 1, 9),
        ("b2", None, None, None, None), ("b3", None, None, None, None),
        ("b4", None, None, None, None), ("b5", None, None, None, None),
        ("b6", 1, 7, None, 5), ("b6", 2, 7, None, 5),
        ("b7", None, None, None, None),
        ("b8", 1, 8, None, 6),
    ]


# made-up click rows for the test
CLICKS = [
    ("s1", "SEARCH", "2024-01-01T00:00:00.123456Z", "e1", "WEB", "{'search_keywords': \"Girl's None dress\"}"),
    ("s1", "ADD_PROMO", "2024-01-01T01:00:00Z", "e2", "WEB", "{'search_keywords': 'None', 'promo_amount': None}"),
    ("s2", "ADD_TO_CART", "2024-01-01T02:00:00+07:00", "e3", "MOBILE",
     "{'product_id': 4074, 'quantity': 1.0, 'item_price': 1006990, 'widget_slot': 'x'}"),
    ("s2", "ITEM_DETAIL", None, "e4", "MOBILE", "{'product_id': 4074, 'quantity"),
    ("s3", "HOMEPAGE", "2024-01-01T03:00:00Z", "e5", "WEB", None),
    ("s3", "SEARCH", "2024-01-01T04:00:00Z", "e6", "WEB", "{'search_keywords': 'café เสื้อ \"q\" \\\\ it\\'s'}"),
    ("s3", "ADD_TO_CART", "2024-01-01T05:00:00Z", "e7", "WEB", "{'product_id': 3, 'quantity': 2.5, 'item_price': 'x'}"),
    ("s4", "SEARCH", "2024-01-01T06:00:00Z", "e8", "WEB", r"{'search_keywords': 'red\xa0\xe9 \\xa0', 'promo_amount': None}"),
]
CLICK_SCHEMA = "session_id string, event_name string, event_time string, event_id string, traffic_source string, event_metadata string"


def test_flatten_clicks(spark):
    flat = {r.event_id: r for r in flatten_clicks(spark.createDataFrame(CLICKS, CLICK_SCHEMA)).collect()}
    assert flat["e1"].search_keywords == "Girl's None dress"
    assert flat["e2"].search_keywords == "None" and flat["e2"].promo_amount is None
    assert (flat["e3"].product_id, flat["e3"].quantity, flat["e3"].item_price) == (4074, 1, 1006990)
    assert flat["e3"].event_time == datetime(2024, 1, 1, 2, 0, 0)
    assert flat["e4"].product_id is None and flat["e4"].event_time is None
    assert flat["e5"].product_id is None
    assert flat["e6"].search_keywords == "café เสื้อ \"q\" \\ it's"
    assert flat["e8"].search_keywords == "red\u00a0\u00e9 \\xa0"
    assert flat["e7"].product_id == 3 and flat["e7"].quantity is None and flat["e7"].item_price is None
    assert flat["e1"].event_time == datetime(2024, 1, 1, 7, 0, 0, 123456)


def test_encode_decode_round_trip(spark):
    flat = flatten_clicks(spark.createDataFrame(CLICKS, CLICK_SCHEMA))
    encoded = encode_clicks(flat)
    sample = encoded.where("event_id = 'e3'").first().value
    assert sample.startswith('{"session_id": "s2", "event_name": "ADD_TO_CART", "event_time": "2024-01-01 02:00:00.000000+0700"')
    assert '"product_id": 4074.0, "quantity": 1.0, "item_price": 1006990.0' in sample
    assert '"payment_status": null' in sample
    decoded = decode_clicks(encoded.select(F.col("value").cast("binary").alias("value")))
    assert sorted(decoded.collect()) == sorted(flat.collect())


def test_decode_and_malformed(spark):
    msgs = spark.createDataFrame([
        (0, 0, '{"session_id": "s", "event_name": "CLICK", "event_time": "2024-11-01 07:08:16.225163+0700", '
               '"event_id": "e", "traffic_source": "WEB", "quantity": 12.0, "product_id": 3.5, "widget_slot": 1}'),
        (0, 1, '{"session_id": "s", "event_name": "CL'),
        (0, 2, '[1, 2]'),
        (1, 0, '"text"'),
        (1, 1, '{"event_id": "only"}'),
        (1, 2, '{"event_id": "a"} {"event_id": "b"}'),
        (1, 3, '{"event_id": "a"}, {"event_id": "b"}'),
        (1, 4, '{"event_id": "a"} junk}'),
    ], "partition int, offset bigint, v string").select(
        "partition", "offset", F.current_timestamp().alias("timestamp"), F.col("v").cast("binary").alias("value"))
    rows = {(r.partition, r.offset): r for r in decode_clicks(msgs, keep=["partition", "offset"]).collect()}
    assert set(rows) == {(0, 0), (1, 1)}
    r = rows[(0, 0)]
    assert r.quantity == 12 and r.product_id is None
    assert r.event_time == datetime(2024, 11, 1, 7, 8, 16, 225163)
    bad = sorted((r.partition, r.offset) for r in malformed(msgs).collect())
    assert bad == [(0, 1), (0, 2), (1, 0), (1, 2), (1, 3), (1, 4)]
    assert msgs.select(is_json_object(F.col("value").cast("string"))).count() == 8


def test_encoder_reproduces_topic_messages(spark, data_dir):
    from shoplake.sources import feeds
    msgs = feeds.click_messages(spark, f"{data_dir}/sf0.01").withColumn("orig", F.col("value").cast("string"))
    full = msgs.where(~F.col("orig").contains("widget_slot") & F.col("orig").contains('"promo_code"')
                      & F.col("orig").contains('"promo_amount"'))
    decoded = decode_clicks(full, keep=["orig", "partition", "offset"])
    again = encode_clicks(decoded.drop("orig", "partition", "offset")).select("value")
    assert decoded.count() > 0
    assert again.exceptAll(decoded.select(F.col("orig").alias("value"))).count() == 0


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2022-03-01T18:30:05.987654Z",), ("2022-03-01T18:30:05",), ("2022-03-01 18:30:05+02:00",)],
                               "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(to_local_time(F.col("s")), wire_time_text(to_local_time(F.col("s")))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
