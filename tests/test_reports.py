"""Companions of products and browsing before a booking, on rows made up for the test."""

import collections
import itertools
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake.plans import models, reports


def test_pairs_of_blocks_equal_all_pairs(spark):
    own = random.Random(4)
    baskets = [sorted(own.sample(range(40), own.choice([0, 1, 2, 3, 7, 8, 30]))) for _ in range(60)]
    want = collections.Counter(pair for b in baskets for pair in itertools.combinations(b, 2))
    for block in (3, 7, 100):
        got = reports.product_pairs(spark.createDataFrame([(b,) for b in baskets], "basket array<int>"), block).collect()
        assert {(r.a, r.b): r.together for r in got} == want and len(got) == len(want)


def test_only_what_comes_before_the_first_booking_counts(spark):
    def events(rows):
        df = spark.createDataFrame(rows, "session_id string, event_id string, event_name string, time string, quantity int, traffic_source string")
        return df.withColumn("event_time", F.col("time").cast("timestamp_ntz"))

    rows = [("a", "1", "SEARCH", "2024-01-01 10:00:00", None, "WEB"), ("a", "2", "ADD_TO_CART", "2024-01-01 10:01:00", 2, "WEB"),
            ("a", "3", "BOOKING", "2024-01-01 10:02:00", None, "WEB"), ("b", "4", "SCROLL", "2024-01-02 10:00:00", None, None),
            ("c", "5", "BOOKING", None, None, "WEB"), ("c", "6", "SEARCH", "2024-01-03 10:00:00", None, "WEB"), ("d", "7", "SEARCH", None, None, "WEB")]
    later = [("a", "8", "BOOKING", "2024-01-01 11:00:00", None, "WEB"), ("a", "9", "ADD_TO_CART", "2024-01-01 10:02:00", 5, "WEB"),
             ("a", "10", "SEARCH", "2024-01-01 10:30:00", None, "WEB"), ("a", "11", "SEARCH", None, None, "WEB")]
    first = sorted(models.sessions_before_booking(events(rows)).collect())
    assert sorted(models.sessions_before_booking(events(rows + later)).collect()) == first
    assert [(r.session_id, r.label, r.search, r.units, r.seconds) for r in first] == [("a", 1, 1, 2, 60), ("b", 0, 0, 0, 0), ("c", 1, 0, 0, 0)]


def test_purchase_intent_tells_sessions_apart(spark, data_dir):
    scored = models.purchase_intent_model(spark, f"{data_dir}/sf0.01").withColumn("label", F.col("label").cast("double")).cache()
    assert scored.where("p_booked is null or p_booked < 0 or p_booked > 1").count() == 0
    assert scored.count() == scored.select("session_id").distinct().count() > 0
    assert BinaryClassificationEvaluator(rawPredictionCol="p_booked").evaluate(scored) >= 0.9
