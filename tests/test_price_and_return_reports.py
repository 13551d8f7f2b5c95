"""Hand-made cases for price changes, return rates, holiday counts and approximate sizes."""

import contextlib
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from salecast.operators import demand, profiling
from salecast.plans import jobs
from support import data_dir

LINES = "shop_id bigint, item_id bigint, date_block_num int, item_price double, item_cnt_day double"


def test_price_changes(spark):
    clean = spark.createDataFrame([
        (1, 7, 0, 10.0, 1.0), (2, 7, 0, 12.0, 2.0), (2, 7, 0, 12.0, -1.0), (1, 7, 1, 5.0, -1.0),
        (1, 7, 3, 9.0, 1.0), (2, 7, 3, 8.0, 1.0), (1, 7, 4, None, 2.0), (1, 7, 6, 4.0, 1.0)], LINES)
    got = [tuple(r) for r in profiling.price_change_events(clean).orderBy("date_block_num").collect()]
    assert got == [
        (7, 0, 12.0, 2.0, None, None, None, None, None),
        (7, 3, 8.0, 2.0, 0, 12.0, 2.0, -4.0, -4.0 / 12.0),
        (7, 4, None, 2.0, 3, 8.0, 2.0, None, None),
        (7, 6, 4.0, 1.0, 4, None, 2.0, None, None)]


def test_return_rates(spark):
    clean = spark.createDataFrame([
        (1, 7, 0, 1.0, 4.0), (1, 7, 1, 1.0, -3.0), (1, 8, 0, 1.0, 4.0), (1, 8, 0, 1.0, -2.0),
        (2, 7, 0, 1.0, -1.0), (2, 9, 0, 1.0, None)], LINES)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in profiling.shop_item_return_rates(clean).collect()}
    assert got == {(1, 7, 0): (4.0, 0.0, 0.0, True), (1, 7, 1): (0.0, 3.0, None, True),
                   (1, 8, 0): (4.0, 2.0, 0.5, False), (2, 7, 0): (0.0, 1.0, None, True),
                   (2, 9, 0): (0.0, 0.0, None, False)}


def test_return_rates_add_up_to_monthly_sales(spark):
    base = data_dir("sf0.001")
    net = jobs.shop_item_return_rates(spark, base).withColumn("net", F.expr("sold_units - returned_units"))
    both = net.join(jobs.monthly_sales(spark, base), ["shop_id", "item_id", "date_block_num"], "full")
    assert both.count() > 0 and both.filter("NOT net <=> item_cnt_M_sum").count() == 0


def holiday_date_type(spark):
    return jobs.holiday_calendar(spark, data_dir("sf0.001")).schema["date"].dataType


def test_approximate_figures_stay_close(spark):
    base = data_dir("sf0.01")
    exact = {r.date_block_num: r for r in jobs.active_keys(spark, base).collect()}
    for r in jobs.approx_active_counts(spark, base).collect():
        assert abs(r.approx_items / exact[r.date_block_num].items - 1) < 0.05
        assert abs(r.approx_shops / exact[r.date_block_num].shops - 1) < 0.05


def test_basket_pairs_of_many_blocks(spark, monkeypatch):
    draw = random.Random(5)
    baskets = {(month, shop, dt.date(2024, month + 1, day)): {int(draw.paretovariate(0.7)) for _ in range(12)}
               for month in (0, 1) for shop in (1, 2, 3) for day in range(1, 9)}
    sold = spark.createDataFrame(
        [(*day, item, 1.0) for day, items in baskets.items() for item in items],
        "date_block_num int, shop_id long, sale_date date, item_id long, item_cnt_day double")
    for name, size in (("BLOCK_ITEMS", 9), ("PLACES", 5), ("STRIP", 4)):
        monkeypatch.setattr(demand, name, size)
    pairs = demand.basket_pairs(sold)
    wanted = set()
    for month in (0, 1):
        days = [items for (m, _, _), items in baskets.items() if m == month]
        count = {i: sum(i in d for d in days) for i in set().union(*days)}
        for item in count:
            together = {i: sum(item in d and i in d for d in days) for i in count if i != item}
            near = sorted((i for i, n in together.items() if n),
                          key=lambda i: (-together[i] / count[i], -together[i], i))[:10]
            wanted |= {(month, item, i, rank, 24, count[item], count[i], together[i]) for rank, i in enumerate(near, 1)}
    got = [tuple(r)[:8] for r in pairs.collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pairs.explain()
    # Pairs never come from joining the items of a shop-day.
    assert "item_id#" not in "".join(line for line in plan.getvalue().splitlines() if "Join" in line)
