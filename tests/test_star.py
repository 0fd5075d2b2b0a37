"""Star schema: dimension ids, key lookups and the fact's laws."""

from datetime import datetime

from pyspark.sql import functions as F

from shoplake.plans import star
from shoplake.schemas import BRONZE_TRANSACTION


def _line(method, status, code, amount, fee=0, lat=1.0, booking="b", product=1):
    return (datetime(2024, 1, 1), 1, booking, "s", method, status, amount, code, fee, datetime(2024, 1, 3), lat, 100.0,
            10, product, 1, 5)


def test_payment_and_promotion_dimensions(spark):
    lines = spark.createDataFrame([
        _line("Card", "Success", "SAVE", 100, booking="b1"),
        _line("Card", "Success", "SAVE", 200, booking="b2"),
        _line("Card", None, None, 0, booking="b3", lat=None),
    ], BRONZE_TRANSACTION)
    pay = star.dim_payment_from(lines)
    assert sorted(tuple(r) for r in pay.collect()) == [(1, "Card", "Success"), (2, "Card", None)]
    promo = star.dim_promotion_from(lines)
    assert sorted(tuple(r) for r in promo.collect()) == [(1, "SAVE", 100), (2, "SAVE", 200)]
    ship = star.dim_shipment_from(lines)
    assert ship.count() == 2
    fact = star.fact_from(lines, pay, ship, promo)
    got = {r.booking_id: (r.payment_id, r.promotion_id, r.shipment_id) for r in fact.collect()}
    assert got["b1"][:2] == (1, 1) and got["b2"][:2] == (1, 2)
    assert got["b3"] == (None, None, None)
    assert got["b1"][2] == got["b2"][2] == 1


def test_fact_laws_on_exports(spark, small):
    from shoplake.plans.ingest import booking_lines
    from shoplake.sources import feeds
    lines = booking_lines(feeds.booking_feed(spark, small))
    pay, ship, promo = star.dim_payment_from(lines), star.dim_shipment_from(lines), star.dim_promotion_from(lines)
    fact = star.fact_from(lines, pay, ship, promo)
    assert fact.count() == lines.count()
    for dim, id_col in ((pay, "payment_id"), (ship, "shipment_id"), (promo, "promotion_id")):
        ids = sorted(r[0] for r in dim.select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1))
    back = fact.where(F.col("payment_id").isNotNull()).join(pay, "payment_id").select(
        "booking_id", "payment_method", "payment_status")
    assert back.subtract(lines.select("booking_id", "payment_method", "payment_status")).count() == 0
    unused = ship.join(fact.select("shipment_id").distinct(), "shipment_id", "left_anti")
    assert unused.where(" and ".join(f"{c} is not null" for c in star.SHIPMENT_KEYS)).count() == 0
