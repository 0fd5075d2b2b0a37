"""Physical plans: no Python UDFs, pushed-down scans, no single-partition work over data rows."""

import contextlib
import io

from shoplake.operators.incremental import new_keys
from shoplake.plans import  marts, star


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(marts.monthly_revenue_by_payment(spark, small))
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,Success)]" in plan
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and "total_amount" not in scan[0] and "shipment_fee" not in scan[0]


def test_partial_top_k_before_the_exchange(spark, small):
    plan = _plan(marts.top_search_keywords(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dense_ids_have_no_single_partition_window_over_rows(spark, small):
    plan = _plan(star.dim_shipment(spark, small))
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    # the only global window is the running sum over the per-partition row counts
    assert windows and all("_part" in line for line in windows)


def test_few_new_keys_go_to_the_rows(spark):
    incoming = spark.range(50).selectExpr("cast(id as string) k", "repeat('x', 100) wide")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        new = new_keys(incoming, incoming.where("k < 40"), "k")
        assert "Exchange hashpartitioning" not in new._jdf.queryExecution().toString()
        assert sorted(r.k for r in new.collect()) == [str(i) for i in range(40, 50)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
