"""Physical plan checks: no cartesian products, no Python in the feature path,
column pruning at the scan, one exchange for the pair and item windows."""

import contextlib
import io

from salecast.operators import cleaning, panel
from salecast.plans import jobs
from salecast.plans.retail import RetailData
from salecast.sources.tables import RetailTables
from support import data_dir


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_path_has_no_cartesian_product_or_python(spark):
    plan = _plan(RetailData(spark, data_dir("sf0.001")).model_table)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_scan_reads_only_selected_columns(spark):
    sales = RetailTables(spark, data_dir("sf0.001")).sales
    plan = _plan(sales.where("item_price > 10").select("shop_id", "item_id"))
    assert "ReadSchema: struct<shop_id:bigint,item_id:bigint,item_price:double>" in plan
    assert "PushedFilters: [IsNotNull(item_price), GreaterThan(item_price,10.0)]" in plan


def test_grid_is_a_broadcast_join_per_month(spark):
    plan = _plan(RetailData(spark, data_dir("sf0.001")).panel)
    assert "BroadcastHashJoin Inner" in plan
    assert "CartesianProduct" not in plan


def test_feature_windows_add_no_shuffle_beyond_the_item_exchange(spark):
    data = RetailData(spark, data_dir("sf0.001"))
    framed_plan = _plan(data.framed)
    assert "hashpartitioning(item_id" in framed_plan
    plan = _plan(data.feature_base)
    assert "hashpartitioning(shop_id, item_id" not in plan


def test_panel_is_never_shuffled(spark):
    data = RetailData(spark, data_dir("sf0.1"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only broadcasts that are asked for
    try:
        joined = panel.panel_group_stats(data.panel, data.shop_stats, data.item_stats,
                                         data.category_stats, data.small_shop_list)
        node = joined._jdf.queryExecution().executedPlan().inputPlan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    side = []  # operators that the panel's rows pass, from the last one down to the item list
    while node.children().size():
        side.append(node.nodeName())
        node = node.children().apply(0)
    assert sum("Join" in name for name in side) == 6
    assert not any("Join" in name for name in side[side.index("Exchange"):])


def test_feature_rows_are_neither_moved_nor_stored(spark):
    data = RetailData(spark, data_dir("sf0.001"))
    for frame in (data.feature_base, data.revenue_deltas(33), data.revenue_frame, data.unit_frame):
        node = frame._jdf.queryExecution().executedPlan().inputPlan()
        above = []  # operators that the rows pass after history and forecast month are stacked
        while node.children().size() and node.nodeName() != "Union":
            above.append(node.nodeName())
            node = node.children().apply(0)
        assert node.nodeName() == "Union"
        assert "Exchange" not in above


def test_panel_rows_are_never_sorted_for_a_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only broadcasts that are asked for
    try:
        data = RetailData(spark, data_dir("sf0.001"))
        node = data.panel_stats._jdf.queryExecution().executedPlan().inputPlan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    passed = []
    while node.children().size() and node.nodeName() != "Exchange":
        passed.append(node.nodeName())
        node = node.children().apply(0)
    assert sum("Join" in name for name in passed) == 6
    assert "Sort" not in passed


def test_forecast_prices_build_only_the_rows_that_hold_them(spark, monkeypatch):
    def unwanted(*_):
        raise AssertionError("the whole grid isn't needed")

    monkeypatch.setattr(panel, "monthly_grid", unwanted)
    assert RetailData(spark, data_dir("sf0.001")).carried.count() > 0


def test_latest_keys_are_the_last_months_of_the_grid(spark):
    sold = spark.createDataFrame([(1, 7, 0), (2, 8, 0), (1, 8, 2), (3, 7, 3)],
                                 "shop_id long, item_id long, date_block_num int")
    pairs = spark.createDataFrame([(1, 7), (2, 7), (1, 8), (3, 8), (9, 7)], "shop_id long, item_id long")
    for small in (True, False):
        rows = {tuple(r) for r in panel.latest_keys(sold, pairs, small).collect()}
        assert rows == {(1, 7, 0), (2, 7, 0), (1, 8, 2)}


def test_panel_has_more_tasks_than_its_small_tables_ask_for(spark, monkeypatch):
    monkeypatch.setattr(panel, "TASK_ROWS", 100)
    sold = spark.range(60).selectExpr("id AS shop_id", "id AS item_id", "0 AS date_block_num")
    assert panel.panel_tasks(sold) == 36
    assert panel.monthly_grid(sold, 36).rdd.getNumPartitions() == 36


def test_trends_and_unit_features_build_no_more_than_they_need(spark, monkeypatch):
    def unwanted(*_):
        raise AssertionError("not needed here")

    base = data_dir("sf0.001")
    monkeypatch.setattr(panel, "panel_group_stats", unwanted)
    for job in (jobs.count_lags, jobs.pair_last_sale, jobs.item_first_sale, jobs.holiday_panel_features):
        assert job(spark, base).columns[:3] == ["shop_id", "item_id", "date_block_num"]
    monkeypatch.setattr(panel, "monthly_panel", unwanted)
    assert jobs.shop_revenue_trend(spark, base).columns[1] == "date_block_num"
    assert jobs.category_revenue_trend(spark, base).columns[1] == "date_block_num"


def test_sums_of_lines_take_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(panel, "TASK_LINES", 500)
    data = RetailData(spark, data_dir("sf0.001"))
    lines = data.tables.sales.count()
    assert data.line_histogram.rdd.getNumPartitions() == -(-lines // 500) > 8
    whole = panel.line_histogram(data.clean_remapped)
    counts = [*panel.KEYS, "item_cnt_day", "_w", "_price_n"]
    assert data.line_histogram.select(counts).exceptAll(whole.select(counts)).isEmpty()
    assert data.line_histogram.count() == whole.count()


def test_dates_are_parsed_after_the_tests_of_numbers(spark):
    clean, _ = cleaning.clean_sales(RetailTables(spark, data_dir("sf0.001")).sales)
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]
    assert filters and all(line.index("item_price") < line.index("RLIKE") for line in filters)
