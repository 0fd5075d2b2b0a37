"""Gold layer and mart laws on the exports."""

from pyspark.sql import functions as F

from shoplake.plans import marts


def test_growth_covers_every_month(spark, small):
    g = marts.monthly_growth(spark, small).orderBy("month").collect()
    months = [r.month for r in g]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1
    assert g[0].revenue_growth is None


def test_category_shares_sum_to_one(spark, small):
    mix = marts.category_mix(spark, small)
    sums = mix.groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums if r.s is not None)


def test_top_products_ranks(spark, small):
    top = marts.top_products_per_category(spark, small)
    assert top.where("rank > 10 or rank < 1").count() == 0
    for r in top.groupBy("master_category").agg(F.min("rank").alias("m")).collect():
        assert r.m == 1
