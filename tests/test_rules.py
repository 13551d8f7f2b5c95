"""Hand-built cases for the cleaning, dimension, panel and feature rules."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salecast.functions import calendar, dates, shops, sizing, stats
from salecast.operators import cleaning, dimensions, features, panel, profiling
from salecast.sources import schemas

RECEIVED = dt.datetime(2013, 1, 2, 20, 0, tzinfo=dt.timezone.utc)


def sales_rows(spark, rows):
    """Sales lines (date, month, shop, item, price, count) with a fixed arrival time."""
    return spark.createDataFrame([(*r, RECEIVED) for r in rows], schemas.SALES)


def test_date_parsing_accepts_padded_and_unpadded_days(spark):
    texts = ["02.01.2013", "2.1.2013", "31.02.2013", " 2.1.2013", "", None, "2013-01-02",
             "1.13.2013", "00.01.2013", "O2.01.2013"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(dates.parse_sale_date(F.col("d"))).collect()]
    assert got[:2] == [dt.date(2013, 1, 2)] * 2
    assert got[2:] == [None] * 8


def test_filter_outliers_keeps_returns_and_drops_missing(spark):
    df = sales_rows(spark, [
        ("01.01.2013", 0, 1, 1, 10.0, 1000.0), ("01.01.2013", 0, 1, 1, 10.0, 1001.0),
        ("01.01.2013", 0, 1, 1, 10.0, -1.0), ("01.01.2013", 0, 1, 1, 10.0, None),
        ("01.01.2013", 0, 1, 1, 49999.99, 1.0), ("01.01.2013", 0, 1, 1, 50000.0, 1.0),
        ("01.01.2013", 0, 1, 1, None, 1.0)])
    kept = sorted((r.item_price, r.item_cnt_day) for r in cleaning.filter_outliers(df).collect())
    assert kept == [(10.0, -1.0), (10.0, 1000.0), (49999.99, 1.0)]


def test_negative_price_becomes_modal_price_of_item_and_month(spark):
    df = sales_rows(spark, [
        ("01.05.2013", 4, 32, 7, 1249.0, 1.0), ("02.05.2013", 4, 32, 7, 1249.0, 1.0),
        ("03.05.2013", 4, 32, 7, 2499.0, 1.0), ("04.05.2013", 4, 32, 7, -1.0, 1.0),
        ("04.05.2013", 4, 32, 8, -1.0, 1.0),
        ("04.05.2013", 5, 32, 9, 20.0, 1.0), ("04.05.2013", 5, 32, 9, 10.0, 1.0),
        ("04.05.2013", 5, 32, 9, -1.0, 1.0)])
    clean, quarantine = cleaning.clean_sales(df)
    assert quarantine.count() == 0
    repaired = {(r.item_id, r.sale_date.day): r.item_price
                for r in clean.where("item_id IN (7, 8)").collect() if r.sale_date.day == 4}
    assert repaired == {(7, 4): 1249.0, (8, 4): None}
    ties = clean.where("item_id = 9").collect()
    assert sorted(r.item_price for r in ties) == [10.0, 10.0, 20.0]


def test_malformed_dates_go_to_quarantine_unchanged(spark):
    df = sales_rows(spark, [("31.02.2013", 1, 1, 1, 5.0, 1.0), ("1.2.2013", 1, 1, 1, 5.0, 1.0),
                            ("1.2.2013", 1, 1, 1, 5.0, 1.0)])
    typed, quarantine = cleaning.split_by_date(df)
    assert typed.count() == 2
    assert [r.date for r in quarantine.collect()] == ["31.02.2013"]
    assert quarantine.columns == df.columns


def test_shop_alias_ids_are_merged_once(spark):
    df = spark.createDataFrame([(s,) for s in (57, 58, 11, 40, 5, 0)], "shop_id bigint")
    got = [r[0] for r in df.select(shops.remap_shop_id(F.col("shop_id"))).collect()]
    assert got == [0, 1, 10, 39, 5, 0]


def test_shop_city_rules(spark):
    raw = spark.createDataFrame(
        [("a", 1, "Moscow Mall"), ("b", 2, "Outbound Trade"), ("c", 3, "Digital Store"),
         ("d", 4, "SPb Mall"), ("e", 34, "Anything Here"), ("f", 6, None),
         ("g", 7, " Leading space"), ("h", 8, "Kazan  Mall"), ("i", 9, "Solo")],
        schemas.SHOPS)
    got = {r.shop_id: r.city for r in dimensions.shop_city(raw).collect()}
    assert got == {1: "Moscow", 2: "Online", 3: "Online", 4: "St. Petersburg",
                   34: "Nizhny Novgorod", 6: None, 7: "", 8: "Kazan", 9: "Solo"}


def test_category_labels(spark):
    raw = spark.createDataFrame(
        [("r", 1, "Games - PS4"), ("r", 2, "Accessories - PS4"),
         ("r", 3, "Game consoles - XBOX"), ("r", 32, "Payment cards (Movie, Music, Games)"),
         ("r", 83, "Batteries"), ("r", 5, "Music books"), ("r", 6, "Service"),
         ("r", 7, None), ("r", 8, "GAMES - PC")], schemas.CATEGORIES)
    got = {r.category_id: (r.category, r.flag_count)
           for r in dimensions.category_label(raw).collect()}
    assert got[1] == ("games", 1)
    assert got[2][0] == "game accessories"
    assert got[3][0] == "game accessories"
    assert got[32] == ("payment cards", 1)
    assert got[83] == ("electronic accessories", 1)
    assert got[5] == ("gifts", 2)
    assert got[6] == (None, 0)
    assert got[7] == (None, 0)
    assert got[8][0] == "games"
    hot = {r.category_id: r for r in dimensions.category_one_hot(raw).collect()}
    assert hot[1].category_games == 1 and sum(hot[6][1:]) == 0


def test_multilabel_variant(spark):
    raw = spark.createDataFrame([("r", 8, "Game consoles - Delivery"), ("r", 35, "Games cards")],
                                schemas.CATEGORIES)
    got = {r.category_id: r for r in dimensions.category_multilabel(raw).collect()}
    assert got[8].games == 1 and got[8].accessories == 1 and got[8].others == 1
    assert got[35].games == 0


def test_exact_percentiles_interpolate_linearly(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)], "g string, v double")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    row = stats.percentiles_from_histogram(
        hist, ["g"], "v", "w", {"p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}).first()
    assert [round(row[c], 9) for c in ("p10", "p25", "p75", "p90")] == [1.3, 1.75, 4.75, 7.9]


def test_histogram_percentiles_equal_numpy_on_skewed_groups(spark):
    rng = np.random.default_rng(7)
    # Made-up skewed data: group 0 holds most rows and many repeated values.
    groups = np.where(rng.uniform(size=3000) < 0.7, 0, rng.integers(1, 6, size=3000))
    values = rng.integers(-3, 12, size=3000).astype(float)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)],
                               "g int, v double")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    qs = {"a": 0.01, "b": 0.1, "c": 0.5, "d": 0.9, "e": 0.99}
    got = {r.g: r for r in stats.percentiles_from_histogram(hist, ["g"], "v", "w", qs).collect()}
    for g in set(groups.tolist()):
        want = np.percentile(values[groups == g], [q * 100 for q in qs.values()])
        assert np.allclose([got[g][k] for k in qs], want)


def test_grid_has_active_shops_times_items_per_month(spark):
    monthly = spark.createDataFrame([(1, 10, 0), (2, 20, 0), (1, 10, 1)],
                                    "shop_id bigint, item_id bigint, date_block_num int")
    grid = panel.monthly_grid(monthly)
    assert sorted(tuple(r) for r in grid.collect()) == [
        (1, 10, 0), (1, 10, 1), (1, 20, 0), (2, 10, 0), (2, 20, 0)]


def test_salted_grid_equals_broadcast_grid(spark):
    shops_m = spark.createDataFrame([(m, s) for m in range(3) for s in range(4)],
                                    "date_block_num int, shop_id bigint")
    items_m = spark.createDataFrame([(m, i) for m in range(3) for i in range(25)],
                                    "date_block_num int, item_id bigint")
    small = sorted(tuple(r) for r in sizing.expand_by_key(
        shops_m, items_m, ["date_block_num"]).select("shop_id", "item_id", "date_block_num")
        .collect())
    salted = sorted(tuple(r) for r in sizing.expand_by_key(
        shops_m, items_m, ["date_block_num"], max_rows=0, salt_buckets=5)
        .select("shop_id", "item_id", "date_block_num").collect())
    assert small == salted and len(small) == 3 * 4 * 25


def test_panel_zero_fills_and_clips(spark):
    rows = [("01.01.2013", 0, 1, 1, 100.0, 30.0), ("02.01.2013", 0, 1, 1, 100.0, 30.0),
            ("02.01.2013", 0, 2, 2, 50.0, -1.0)]
    clean, _ = cleaning.clean_sales(sales_rows(spark, rows))
    labels = spark.createDataFrame([], "item_id bigint, category_id bigint, category string")
    got = {(r.shop_id, r.item_id): r for r in
           panel.monthly_panel(panel.monthly_sales(clean), labels).collect()}
    assert len(got) == 4
    assert (got[(1, 1)].item_cnt_M_sum, got[(1, 1)].item_cnt_M_avg) == (40.0, 20.0)
    assert (got[(2, 2)].item_cnt_M_sum, got[(2, 2)].item_price_M_avg) == (0.0, 50.0)
    assert got[(1, 2)].item_cnt_M_sum == 0.0 and got[(1, 2)].category == "unknown"


def series_a(spark):
    """Series A: one pair with (month, count) (0, 0), (1, 2), (2, 0), (5, 3), (6, 0)."""
    return spark.createDataFrame(
        [(1, 1, m, float(c)) for m, c in ((0, 0), (1, 2), (2, 0), (5, 3), (6, 0))],
        "shop_id bigint, item_id bigint, date_block_num int, item_cnt_M_sum double")


def test_recency_and_lags_on_series_a(spark):
    frame = series_a(spark)
    out = frame.select("date_block_num", *[e.alias(n) for n, e in {
        **features.recency_intervals(frame),
        **features.row_lags(["item_cnt_M_sum"], (2,)),
        **features.calendar_lags(["item_cnt_M_sum"], (2,))}.items()]).orderBy(
        "date_block_num").collect()
    assert [r.shop_item_first_sale for r in out] == [0, 1, 2, 5, 6]
    assert [r.shop_item_last_sale for r in out] == [0, 0, 1, 4, 1]
    assert [r.item_cnt_M_sum_lag2 for r in out] == [0, 0, 0, 2, 0]
    assert [r.item_cnt_M_sum_cal2 for r in out] == [0, 0, 0, 0, 0]


def test_item_last_sale_is_equal_for_all_shops(spark):
    frame = spark.createDataFrame(
        [(1, 5, 0, 3.0), (2, 5, 0, 0.0), (1, 5, 2, 1.0), (2, 5, 2, 0.0), (2, 5, 1, 0.0)],
        "shop_id bigint, item_id bigint, date_block_num int, item_cnt_M_sum double")
    out = frame.select("shop_id", "date_block_num",
                       features.recency_intervals(frame)["item_last_sale"].alias("x"))
    got = {(r.shop_id, r.date_block_num): r.x for r in out.collect()}
    assert got[(1, 2)] == 2 and got[(2, 2)] == 2 and got[(2, 1)] == 1 and got[(1, 0)] == 0


def test_revenue_delta_is_zero_over_zero_mean(spark):
    frame = spark.createDataFrame(
        [(1, 1, m, "x", float(r), float(r)) for m, r in ((0, 0), (1, 10), (2, 20))]
        + [(2, 2, m, "y", 0.0, 0.0) for m in (0, 1)],
        "shop_id bigint, item_id bigint, date_block_num int, category string, "
        "shop_item_revenue_M double, shop_revenue_M double")
    frame = frame.withColumns({"item_revenue_M": F.lit(1.0), "category_revenue_M": F.lit(0.0)})
    out = features.revenue_deltas(features.revenue_means(frame))
    got = {(r.shop_id, r.date_block_num): r.shop_item_revenue_M_delta for r in out.collect()}
    assert got == {(1, 0): -1.0, (1, 1): 0.0, (1, 2): 1.0, (2, 0): 0.0, (2, 1): 0.0}


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(13,), (34,), (1,)], "date_block_num int")
    rows = {r.date_block_num: r for r in features.calendar_features(df).collect()}
    assert (rows[13].month, rows[13].days_per_month, rows[13].year) == (2, 28 / 30, 2014)
    assert (rows[34].month, rows[34].days_per_month, rows[34].year) == (11, 1.0, 2015)
    assert rows[34].month_start == dt.date(2015, 11, 1)
    assert rows[1].days_per_month == 28 / 30


def test_histogram_bins_include_maximum_and_empty_bins(spark):
    df = sales_rows(spark, [("1.1.2013", 0, 1, 1, p, 1.0) for p in (0.0, 5.0, 10.0, 10.0)])
    got = {r.bin: r.rows for r in profiling.price_histogram(df, "item_price >= 0").collect()}
    assert got == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0, 7: 0, 8: 0, 9: 2}
    flat = profiling.price_histogram(df, "item_price = 10").collect()
    assert [(r.bin, r.rows) for r in flat if r.rows] == [(0, 2)]
    assert profiling.price_histogram(df, "item_price > 1e9").count() == 0


def test_box_stats_whiskers_and_outliers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = sales_rows(spark, [("1.1.2013", 0, 1, 1, v, 1.0) for v in values])
    row = {r.series: r for r in profiling.box_stats(df).collect()}
    p = row["prices"]
    assert (p.n, p.q1, p.median, p.q3) == (5, 2.0, 3.0, 4.0)
    assert (p.lower_whisker, p.upper_whisker, p.outliers) == (1.0, 4.0, 1)
    assert row["returns"].n == 0 and row["returns"].q1 is None


def test_late_arrivals_are_counted_in_utc_days(spark):
    late = dt.datetime(2013, 2, 3, 1, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("1.1.2013", 0, 1, 1, 1.0, 1.0, RECEIVED), ("31.1.2013", 0, 1, 1, 1.0, 1.0, late)],
        schemas.SALES)
    row = profiling.late_arrivals(df).first()
    assert (row.rows, row.late_rows, row.max_delay_days) == (2, 1, 2)


def test_sample_is_reproducible_whatever_the_partitioning(spark):
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    a = [r.k for r in profiling.sample_rows(df, ["k"], 10, seed=3).collect()]
    b = [r.k for r in profiling.sample_rows(df.repartition(7), ["k"], 10, seed=3).collect()]
    assert a == b and len(set(a)) == 10
    assert profiling.sample_rows(df.limit(4), ["k"], 10).count() == 4


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(0,), (11,), (12,)], "m int")
    rows = df.select(calendar.month_of_year(F.col("m")), calendar.block_year(F.col("m"))).collect()
    assert [tuple(r) for r in rows] == [(1, 2013), (12, 2013), (1, 2014)]
    assert math.isclose(31 / 30, df.select(calendar.days_per_month(F.lit(0))).first()[0])


@pytest.mark.parametrize("aliases", [None, {3: 4}])
def test_remap_operator_touches_only_shop_ids(spark, aliases):
    df = sales_rows(spark, [("1.1.2013", 0, 3, 1, 1.0, 1.0), ("1.1.2013", 0, 57, 1, 1.0, 1.0)])
    got = [r.shop_id for r in cleaning.remap_shop_ids(df, aliases=aliases).collect()]
    assert got == ([3, 0] if aliases is None else [4, 57])


def test_column_patterns_and_preview(spark):
    from salecast.functions import columns

    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0)], "k int, a_price double, b_cnt double, c double")
    assert columns.columns_matching(df, "price", "cnt") == ["a_price", "b_cnt"]
    assert columns.select_matching(df, "price", keep=("k",)).columns == ["k", "a_price"]
    assert columns.drop_matching(df, "_", unless=("cnt",)).columns == ["k", "b_cnt", "c"]
    ids = spark.range(20).withColumnRenamed("id", "k")
    assert [r.k for r in profiling.preview_rows(ids, ["k"], 3).collect()] == [0, 1, 2]


def test_global_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(11)
    # Made-up values with heavy repeats and a long tail.
    values = np.concatenate([rng.integers(0, 5, 4000), rng.exponential(50, 1000).round(2)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    hist = df.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    qs = {"a": 0.0, "b": 0.01, "c": 0.5, "d": 0.99, "e": 1.0}
    got = stats.global_percentiles(hist, "v", "w", qs, partitions=7)
    want = np.percentile(values, [q * 100 for q in qs.values()])
    assert np.allclose([got[k] for k in qs], want)
