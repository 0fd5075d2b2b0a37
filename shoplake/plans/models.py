"""Models trained with Spark ML on the booking and click marts.

* ``payment_failure_model``: logistic regression of a failed payment on the
  payment method, basket size and value, promotion use, shipping fee and
  local hour; trained on bookings before a cut-off date and scored on the
  bookings after it.
* ``customer_segments``: k-means over standardized recency, frequency,
  spend and web share of each buying customer.
* ``purchase_intent_model``: boosted trees on what a session did before its
  first booking; trained on sessions before a cut-off date.

All fit with Spark ML's distributed optimizers; features are built with
built-in column expressions. Fitting and scoring read the features many times,
so those that come from the click log are stored first.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import base
from shoplake.session import checkpoint_dir
from shoplake.sources import feeds

_NUMERIC = ["n_items", "units_f", "log_value", "has_promo", "fee_f", "hour_sin", "hour_cos"]


def _booking_features(b: DataFrame) -> DataFrame:
    hour = F.hour("created_at").cast("double")
    return b.select(
        "booking_id", "created_at",
        F.coalesce("payment_method", F.lit("(none)")).alias("method"),
        F.col("n_items").cast("double").alias("n_items"),
        F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units_f"),
        F.log1p(F.coalesce(F.col("items_value").cast("double"), F.lit(0.0))).alias("log_value"),
        F.col("promo_code").isNotNull().cast("double").alias("has_promo"),
        F.log1p(F.coalesce(F.col("shipment_fee").cast("double"), F.lit(0.0))).alias("fee_f"),
        F.sin(hour * 3.141592653589793 / 12).alias("hour_sin"),
        F.cos(hour * 3.141592653589793 / 12).alias("hour_cos"),
        F.when(F.col("payment_status") == "Failed", 1).when(F.col("payment_status") == "Success", 0)
        .cast("int").alias("label"),
    )


def failure_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="method", outputCol="method_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["method_ix"], outputCols=["method_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["method_vec", *_NUMERIC], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def payment_failure_model(spark: SparkSession, raw_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Chance of a failed payment for each booking from the cut-off date on, from a model of earlier bookings."""
    b = base.bookings(feeds.booking_feed(spark, raw_dir)).where(F.col("created_at").isNotNull())
    feats = _booking_features(b).where(F.col("label").isNotNull())
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = feats.where(F.col("created_at") < cut)
    test = feats.where(F.col("created_at") >= cut)
    # one scored row per booking id: its earliest version
    first = test.groupBy("booking_id").agg(F.min_by(F.struct(*test.columns), F.struct("created_at", "label")).alias("r"))
    test = first.select("r.*")
    model = failure_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select("booking_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].cast("double").alias("p_failed"))


def customer_segments(spark: SparkSession, raw_dir: str, k: int = 5, as_of: str = "2025-01-01") -> DataFrame:
    """Behaviour segments of buying customers from recency, frequency, spend and web share of sessions."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    rfm = paid.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("local_date")).alias("recency_days"),
        F.count_distinct("booking_id").alias("frequency"),
        F.coalesce(F.sum("items_value"), F.lit(0)).alias("monetary"))
    sessions = base.read_clicks(spark, raw_dir).groupBy("session_id").agg(
        F.min("traffic_source").alias("traffic_source"))
    channel = paid.select("customer_id", "session_id").distinct().join(sessions, "session_id").groupBy(
        "customer_id").agg(F.avg((F.col("traffic_source") == "WEB").cast("double")).alias("web_share"))
    data = rfm.join(channel, "customer_id", "left").select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.coalesce("web_share", F.lit(0.0)).alias("web_share"))
    checkpoint_dir(spark)
    data = data.checkpoint()
    vec = data.select("*", F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("r"),
                      F.log1p(F.col("frequency").cast("double")).alias("f"),
                      F.log1p(F.col("monetary").cast("double")).alias("m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m", "web_share"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=7),
    ])
    model = pipeline.fit(vec)
    return model.transform(vec).select("customer_id", "recency_days", F.col("frequency").cast("bigint"),
                                       F.col("monetary").cast("bigint"), "web_share", F.col("segment").cast("int"))


# -- purchase intent ------------------------------------------------------------

_BROWSING = ("HOMEPAGE", "SCROLL", "ITEM_DETAIL", "SEARCH", "CLICK", "PROMO_PAGE", "ADD_TO_CART", "ADD_PROMO")


def sessions_before_booking(clicks: DataFrame) -> DataFrame:
    """Per session with a time: its first event, whether it booked, and what happened before its first booking.

    ``clicks`` holds each event once. Events at or after the first BOOKING event, and events without a time,
    tell nothing about the way to it and are left out of all features.
    """
    is_booking = F.col("event_name") == "BOOKING"
    sessions = clicks.groupBy("session_id").agg(
        F.min("event_time").alias("first_event"), F.max(F.coalesce(is_booking, F.lit(False)).cast("int")).alias("label"),
        F.min(F.when(is_booking, F.col("event_time"))).alias("booked_at"))
    sessions = sessions.where(F.col("first_event").isNotNull())
    ends = sessions.where("label = 1").select("session_id", F.col("booked_at").alias("end"), F.lit(True).alias("ends"))
    before = clicks.where(F.col("event_time").isNotNull() & ~F.coalesce(is_booking, F.lit(False))).join(ends, "session_id", "left").where(
        F.col("ends").isNull() | (F.col("event_time") < F.col("end")))
    counts = [F.count(F.when(F.col("event_name") == n, 1)).alias(n.lower()) for n in _BROWSING]
    browsing = before.groupBy("session_id").agg(
        *counts, F.timestamp_diff("SECOND", F.min("event_time"), F.max("event_time")).alias("seconds"),
        F.coalesce(F.sum(F.when(F.col("event_name") == "ADD_TO_CART", F.col("quantity"))), F.lit(0)).alias("units"),
        F.max((F.col("traffic_source") == "WEB").cast("int")).alias("web"))
    features = [*(n.lower() for n in _BROWSING), "seconds", "units", "web"]
    return sessions.join(browsing, "session_id", "left").select(
        "session_id", "first_event", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])


def intent_pipeline(columns: list) -> Pipeline:
    """Boosted trees over the counts of a session's events."""
    return Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"),
                            GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=5)])


def purchase_intent_model(spark: SparkSession, raw_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Chance that a session ends in a booking, for sessions from the cut-off date on, from a model of earlier ones."""
    checkpoint_dir(spark)
    sessions = sessions_before_booking(base.read_clicks(spark, raw_dir)).checkpoint()
    cut = F.lit(cutoff).cast("timestamp_ntz")
    model = intent_pipeline(sessions.columns[3:]).fit(sessions.where(F.col("first_event") < cut))
    return model.transform(sessions.where(F.col("first_event") >= cut)).select(
        "session_id", "label", vector_to_array("probability")[1].alias("p_booked"))
