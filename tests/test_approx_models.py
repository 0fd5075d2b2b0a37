"""Approximate reports against exact counts, and the failure model against held-out labels."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake.functions.clicks import flatten_clicks
from shoplake.plans import approx, base, models
from shoplake.sources import feeds


def test_daily_sessions_within_bounds(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    est = approx.approx_daily_sessions(spark, d)
    exact = flatten_clicks(feeds.click_log(spark, d)).where("event_time is not null").groupBy(
        F.to_date("event_time").alias("day")).agg(F.count_distinct("session_id").alias("xs"),
                                                   F.count_distinct("event_id").alias("xe"))
    assert est.count() == exact.count()
    err = est.join(exact, "day").select(F.abs(F.col("sessions") / F.col("xs") - 1).alias("es"),
                                        F.abs(F.col("events") / F.col("xe") - 1).alias("ee"))
    row = err.agg(F.max("es"), F.max("ee"), F.avg((F.col("es") <= 0.05).cast("double")),
                  F.avg((F.col("ee") <= 0.05).cast("double"))).first()
    assert row[0] <= 0.15 and row[1] <= 0.15 and row[2] >= 0.95 and row[3] >= 0.95


def test_monthly_buyers_within_two_percent(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    est = approx.approx_monthly_buyers(spark, d)
    paid = base.paid_bookings(feeds.booking_feed(spark, d)).where("month is not null")
    exact = paid.groupBy("month").agg(F.count_distinct("customer_id").alias("xb"),
                                      F.count_distinct("booking_id").alias("xo"))
    j = est.join(exact, "month")
    assert j.count() == exact.count() == est.count()
    assert j.where((F.abs(F.col("buyers") / F.col("xb") - 1) > 0.02) | (F.col("orders") != F.col("xo"))).count() == 0


def test_basket_quantile_ranks(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    est = {r.payment_method: r for r in approx.approx_basket_quantiles(spark, d).collect()}
    paid = base.paid_bookings(feeds.booking_feed(spark, d)).where("items_value is not null")
    values = {}
    for r in paid.select("payment_method", "items_value").collect():
        values.setdefault(r.payment_method, []).append(r.items_value)
    for method, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[method].bookings == n
        for q, got in ((0.5, est[method].p50), (0.9, est[method].p90), (0.99, est[method].p99)):
            exact_rank = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n) + 1


def test_hot_products_are_exact_heavy_hitters(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    got = {r.product_id: r.cart_adds for r in approx.approx_hot_products(spark, d).collect()}
    adds = flatten_clicks(feeds.click_log(spark, d)).where("event_name = 'ADD_TO_CART' and product_id is not null")
    total = adds.count()
    exact = {r.product_id: r[1] for r in adds.groupBy("product_id").count().collect()}
    for pid, n in exact.items():
        if n > 0.001 * total:
            assert pid in got and abs(got[pid] - n) <= 0.0005 * total
        if n < 0.0005 * total:
            assert pid not in got


def test_failure_model_auc(spark, data_dir):
    scored = models.payment_failure_model(spark, f"{data_dir}/sf0.01")
    assert scored.select("booking_id").distinct().count() == scored.count()
    assert scored.where((F.col("p_failed") < 0) | (F.col("p_failed") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_failed", labelCol="label").evaluate(scored)
    assert auc >= 0.6


def test_customer_segments_cover_every_buyer(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    seg = models.customer_segments(spark, d, k=4)
    buyers = base.paid_bookings(feeds.booking_feed(spark, d)).where(
        "customer_id is not null and created_at is not null").select("customer_id").distinct()
    assert seg.count() == buyers.count() == seg.select("customer_id").distinct().count()
    assert seg.where("segment < 0 or segment >= 4").count() == 0
    assert seg.select("segment").distinct().count() > 1


def test_intent_model_reads_the_click_log_before_it_fits(spark, small):
    scored = models.purchase_intent_model(spark, small)
    assert scored.inputFiles() == [] and scored.count() > 0


def test_segments_read_the_exports_before_they_fit(spark, small):
    segments = models.customer_segments(spark, small)
    assert segments.inputFiles() == [] and segments.count() > 0
