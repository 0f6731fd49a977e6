"""Physical plans: what a large run depends on."""

from __future__ import annotations

from cancellens.plans import orders, report


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_snapshot_combines_map_side_before_its_shuffle(spark, sf0001):
    plan = _plan(orders.canceled_orders(spark, sf0001))
    assert "partial_min" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = _formatted(orders.canceled_orders(spark, sf0001))
    assert "EqualTo(order_status,Canceled)" in text and "IsNotNull(placed_ts)" in text
    # order_extended is read for its fee, time, source and folder columns only.
    assert "ReadSchema: struct<order_number:bigint,retail_delivery_fee:decimal(19,2),shipping_insurance_amount:decimal(19,2),placed_ts" in text


def test_jobs_read_only_the_feed_columns_they_use(spark, sf0001):
    from cancellens.plans import metrics

    for job in (metrics.cancellations_by_channel_day, metrics.cancellation_rate_by_seller):
        text = _formatted(job(spark, sf0001))
        assert "buyer_comments" not in text and "order_currency" not in text and "retail_delivery_fee" not in text


def test_data_tests_do_not_copy_rows(spark, sf0001):
    from cancellens.operators.checks import accepted_values, not_null, run_checks

    feed = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    plan = _formatted(run_checks(feed, [accepted_values("type", ["ORDER"]), accepted_values("order_status", ["Placed"]), not_null("placed_ts")]))
    tree = plan.split("\n\n")[0]
    # Rows of the plan run from the result down to the scan: the copies are made of grouped rows.
    assert tree.index("Expand") < tree.index("Exchange", tree.index("Expand")) < tree.index("Scan parquet")


def test_items_are_cut_to_canceled_orders_before_repeats_are_removed(spark, sf0001):
    from cancellens.plans import metrics

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = metrics.cancellations_by_vehicle(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join LeftSemi" in plan
    # Only the removal of repeated rows groups by every column, this one included.
    repeats = next(line for line in plan.splitlines() if "Aggregate [" in line and "core_charge#" in line)
    assert plan.index(repeats) < plan.index("Join LeftSemi")


def test_report_has_no_python_and_one_brand_join(spark, sf0001):
    plan = _plan(report.canceled_items_report(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("bb_account_id") >= 1
    assert plan.count("FileScan parquet [account_id") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf0001):
    from cancellens.plans import metrics

    for job in (metrics.top_canceled_parts_by_brand, metrics.top_sellers_by_channel_type):
        plan = _plan(job(spark, sf0001))
        assert plan.count("WindowGroupLimit") >= 2, plan


def test_first_row_pick_keeps_one_shuffle_per_feed(spark, sf0001):
    plan = _plan(orders.canceled_orders(spark, sf0001))
    # One exchange per feed (on order_number); the fee join reuses the partitioning or broadcasts.
    assert plan.count("Exchange hashpartitioning(order_number") <= 2
