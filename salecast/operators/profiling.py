"""Profiling of the sales feed and of the monthly features.

These jobs yield the data behind exploration charts and feed-quality reports:
counts of the problems the cleaning rules address, box-plot figures,
histograms, price histories, trend series, duplicate and orphan lines, arrival
delays.  Every aggregate is map-side combined before it shuffles, so a hot
shop, item or group of copies only costs its number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salecast.functions import dates, shops, stats
from salecast.operators.cleaning import (
    MAX_DAILY_COUNT, PARSED_CTE, PRICE_LIMIT, SALES_COLUMNS,
)
from salecast.operators.dimensions import ENRICHED_SALES_CTES
from salecast.operators.features import FEATURES_CTES
from salecast.operators.panel import PANEL_CTES, SUM_CLIP

BOX_SERIES = ("returns", "sales", "prices")
HISTOGRAM_BINS = 10


def _problem_flags() -> dict[str, Column]:
    """Row conditions of the feed problems, each TRUE or FALSE (never NULL)."""
    cnt, price = F.col("item_cnt_day"), F.col("item_price")

    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    return {
        "returns": flag(cnt < 0),
        "bulk_counts": flag(cnt > MAX_DAILY_COUNT),
        "big_prices": flag(price >= PRICE_LIMIT),
        "negative_prices": flag(price < 0),
        "null_counts": cnt.isNull(),
        "null_prices": price.isNull(),
        "malformed_dates": ~dates.is_well_formed(F.col("date")),
    }


def anomaly_counts(sales: DataFrame) -> DataFrame:
    """One row of problem counts over the whole feed, repeated rows included.

    Rows are first grouped on all seven columns (copies collapse map-side), so
    the repeated-row count and every problem count come from one shuffle.
    """
    grouped = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    flags = _problem_flags()
    return grouped.agg(
        F.sum("_copies").alias("rows"),
        *[F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).alias(name)
          for name, cond in [(n, flags[n]) for n in (
              "returns", "bulk_counts", "big_prices", "negative_prices", "null_counts",
              "null_prices", "malformed_dates")]],
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "rows", "returns", "bulk_counts", "big_prices", "negative_prices", "null_counts",
        "null_prices", "malformed_dates", "repeated_rows")])


def sales_quality_report(sales: DataFrame, shops_raw: DataFrame,
                         items_raw: DataFrame) -> DataFrame:
    """Per-month problem counts, unknown shops and items, and rows kept by cleaning.

    Lines are first counted per (month, shop, item), so only that much smaller
    table meets the shop and item lists; the per-month report sums it.
    """
    flags = _problem_flags()
    order = ["malformed_dates", "null_prices", "negative_prices", "big_prices",
             "null_counts", "bulk_counts", "returns"]
    kept = (~flags["malformed_dates"] & F.coalesce(
        (F.col("item_cnt_day") <= MAX_DAILY_COUNT) & (F.col("item_price") < PRICE_LIMIT),
        F.lit(False)))
    per_key = sales.groupBy("date_block_num", "shop_id", "item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(flags[n]).alias(n) for n in order],
        F.count_if(kept).alias("clean_rows"))
    known_shops = shops_raw.select(F.col("sid").alias("shop_id"), F.lit(True).alias("_ks"))
    known_items = (items_raw.select(F.col("it_id").alias("item_id")).distinct()
                   .withColumn("_ki", F.lit(True)))
    joined = (per_key.join(known_shops, "shop_id", "left")
              .join(known_items, "item_id", "left"))
    return joined.groupBy("date_block_num").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(n).alias(n) for n in order],
        F.coalesce(F.sum(F.when(F.col("_ks").isNull(), F.col("rows"))), F.lit(0))
        .alias("unknown_shops"),
        F.coalesce(F.sum(F.when(F.col("_ki").isNull(), F.col("rows"))), F.lit(0))
        .alias("unknown_items"),
        F.sum("clean_rows").alias("clean_rows"))


def orphan_sales(sales: DataFrame, shops_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    """Lines naming shop or item ids missing from the lists, per missing id.

    Lines are aggregated per id first; only the per-id summaries meet the
    dimension lists in an anti join.
    """
    def per_id(kind: str, id_col: str, known: DataFrame) -> DataFrame:
        summary = sales.groupBy(id_col).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units"),
            F.min("date_block_num").alias("first_month"),
            F.max("date_block_num").alias("last_month"))
        return (summary.join(known, id_col, "left_anti")
                .select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"),
                        "rows", "units", "first_month", "last_month"))

    items = per_id("item", "item_id", items_raw.select(F.col("it_id").alias("item_id")))
    shops = per_id("shop", "shop_id", shops_raw.select(F.col("sid").alias("shop_id")))
    return items.unionByName(shops)


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Groups of identical lines seen at least twice, with their copy count."""
    return (sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def box_stats(sales: DataFrame) -> DataFrame:
    """Quartiles, 1.5 x IQR fences, whiskers and outlier counts of three series.

    The series are returned counts (below 0), sold counts (above 0) and all
    non-null prices.  Exact quartiles come from value histograms whose values are
    spread over all tasks; whiskers and outliers from a second pass over them.
    """
    cnt, price = F.col("item_cnt_day"), F.col("item_price")
    series = {"returns": F.when(cnt < 0, cnt), "sales": F.when(cnt > 0, cnt), "prices": price}
    rows = []
    for name in BOX_SERIES:
        hist = (sales.select(series[name].alias("v")).where("v IS NOT NULL")
                .groupBy("v").agg(F.count(F.lit(1)).alias("_w")))
        quarter = stats.global_percentiles(hist, "v", "_w", {"q1": 0.25, "median": 0.5, "q3": 0.75})
        if quarter["q1"] is None:
            rows.append((name, 0, None, None, None, None, None, None))
            continue
        spread = 1.5 * (quarter["q3"] - quarter["q1"])
        low, high = quarter["q1"] - spread, quarter["q3"] + spread
        v, inside = F.col("v"), F.col("v").between(low, high)
        n, lower, upper, outliers = hist.agg(
            F.sum("_w"), F.min(F.when(v >= low, v)), F.max(F.when(v <= high, v)),
            F.coalesce(F.sum(F.when(~inside, F.col("_w"))), F.lit(0))).first()
        rows.append((name, n, *quarter.values(), lower, upper, outliers))
    return sales.sparkSession.createDataFrame(rows, (
        "series string, n long, q1 double, median double, q3 double, lower_whisker double, "
        "upper_whisker double, outliers long"))


def price_histogram(sales: DataFrame, condition: Column | str | None = None,
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of the prices of a slice of lines.

    The default slice is the oversized prices (``item_price > 50000``).  The
    slice's least and greatest price reach the binning step as two literals;
    empty bins are listed with 0 rows and an empty slice gives no rows.
    """
    if condition is None:
        condition = F.col("item_price") > PRICE_LIMIT
    elif isinstance(condition, str):
        condition = F.expr(condition)
    prices = sales.where(condition & F.col("item_price").isNotNull()).select("item_price")
    lo, hi = prices.agg(F.min("item_price"), F.max("item_price")).first()
    spark = sales.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, rows bigint")
    width = (hi - lo) / bins
    if width == 0:
        bin_expr = F.lit(0)
    else:
        bin_expr = F.least(F.floor((F.col("item_price") - F.lit(lo)) / F.lit(width)),
                           F.lit(bins - 1))
    counts = prices.groupBy(bin_expr.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("bin_hi"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def price_history(typed: DataFrame, item_id: int = 1, month: int = 4) -> DataFrame:
    """Lines per day and price of one item in one month."""
    return (typed.where((F.col("item_id") == item_id) & (F.col("date_block_num") == month)
                        & F.col("item_price").isNotNull())
            .groupBy("sale_date", "item_price").agg(F.count(F.lit(1)).alias("lines")))


def pair_sales_series(clean_remapped: DataFrame, shop_id: int = 31, item_id: int = 1) -> DataFrame:
    """One pair's clipped monthly unit sums over the months it is in the grid.

    A pair is in the grid of a month when its shop sold anything and its item
    sold anywhere, so only the lines of that shop or that item are read.
    """
    of_shop, of_item = F.col("shop_id") == shop_id, F.col("item_id") == item_id
    sold = F.coalesce(F.sum(F.when(of_shop & of_item, F.col("item_cnt_day"))), F.lit(0.0))
    return (clean_remapped.where(of_shop | of_item).groupBy("date_block_num")
            .agg(F.max(of_shop).alias("_shop"), F.max(of_item).alias("_item"),
                 F.least(F.greatest(sold, F.lit(SUM_CLIP[0])), F.lit(SUM_CLIP[1])).alias("item_cnt_M_sum"))
            .where("_shop AND _item").select("date_block_num", "item_cnt_M_sum"))


def revenue_trend(cells: DataFrame, key: str, revenue: str) -> DataFrame:
    """Relative deviation of a group's monthly revenue from its mean over all frame rows.

    ``cells`` has one row per group and month: ``revenue``, which all frame rows of the
    group share that month, and ``rows``, their number.  So the frame isn't needed.
    """
    group = Window.partitionBy(key)
    mean = F.sum(F.col("revenue") * F.col("rows")).over(group) / F.sum("rows").over(group)
    delta = F.when(F.col("mean") == 0, 0.0).otherwise((F.col("revenue") - F.col("mean")) / F.col("mean"))
    return cells.withColumn("mean", mean).select(key, "date_block_num", delta.alias(f"{revenue}_delta"))


def _cells(rows: DataFrame, month_stats: DataFrame, key: str) -> DataFrame:
    """Group months with their number of frame rows and their revenue, 0 without statistics."""
    price, units = F.col(f"{key}_item_price_M_avg"), F.col(f"{key}_item_cnt_M_sum")
    return (rows.join(month_stats, [key, "date_block_num"], "left")
            .select(key, "date_block_num", "rows", F.coalesce(price * units, F.lit(0.0)).alias("revenue")))


def shop_revenue_trend(monthly: DataFrame, wanted: DataFrame, shop_stats: DataFrame, known_shops: DataFrame,
                       shops: Sequence[int] = (2, 10, 25), forecast_month: int = 34) -> DataFrame:
    """Monthly shop revenue delta of the chosen shops, history months only.

    ``monthly`` has the pairs sold per month and ``wanted`` the pairs to forecast.  A shop
    has a frame row per item active in each month that it sold in, and one per wanted pair.
    """
    chosen = F.col("shop_id").isin(*shops)
    items = monthly.groupBy("date_block_num").agg(F.count_distinct("item_id").alias("rows"))
    history = monthly.where(chosen).select("shop_id", "date_block_num").distinct().join(items, "date_block_num")
    ahead = wanted.where(chosen).groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows"))
    rows = (history.select("shop_id", "date_block_num", "rows")
            .union(ahead.select("shop_id", F.lit(forecast_month).cast("int"), "rows"))
            .join(known_shops.select("shop_id"), "shop_id", "left_semi"))
    return (revenue_trend(_cells(rows, shop_stats, "shop_id"), "shop_id", "shop_revenue_M")
            .where(F.col("date_block_num") < forecast_month))


def category_revenue_trend(monthly: DataFrame, wanted: DataFrame, category_stats: DataFrame,
                           known_shops: DataFrame, item_labels: DataFrame,
                           labels: Sequence[str] = ("movie", "games", "gifts"),
                           forecast_month: int = 34) -> DataFrame:
    """Monthly category revenue delta of the chosen labels, forecast month included.

    A category has a frame row per known shop and item of the category active in a month.
    """
    known = known_shops.select("shop_id")
    chosen = item_labels.where(F.col("category").isin(*labels)).select("item_id", "category")
    shops = monthly.join(known, "shop_id", "left_semi").groupBy("date_block_num").agg(
        F.count_distinct("shop_id").alias("shops"))
    items = (monthly.select("date_block_num", "item_id").distinct().join(chosen, "item_id")
             .groupBy("category", "date_block_num").agg(F.count(F.lit(1)).alias("items")))
    ahead = (wanted.join(known, "shop_id", "left_semi").join(chosen, "item_id")
             .groupBy("category").agg(F.count(F.lit(1)).alias("rows")))
    rows = (items.join(shops, "date_block_num")
            .select("category", "date_block_num", (F.col("items") * F.col("shops")).alias("rows"))
            .union(ahead.select("category", F.lit(forecast_month).cast("int"), "rows")))
    return revenue_trend(_cells(rows, category_stats, "category"), "category", "category_revenue_M")


def approx_active_counts(clean_remapped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of active shops and items per month."""
    return (clean_remapped.groupBy("date_block_num").agg(
        F.approx_count_distinct("shop_id", rsd).cast("double").alias("approx_shops"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("approx_items"))
        .withColumn("approx_grid_rows", F.col("approx_shops") * F.col("approx_items")))


def approx_item_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily-count percentiles per item and month (bounded memory)."""
    qs = F.percentile_approx("item_cnt_day", [0.10, 0.25, 0.75, 0.90], accuracy)
    return (clean.groupBy("date_block_num", "item_id")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("date_block_num", "item_id", "n",
                    *[F.col("_q")[i].alias(name) for i, name in
                      enumerate(("p10", "p25", "p75", "p90"))]))


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Lines that reached the feed after their month ended, and the longest delay."""
    end = dates.month_end_micros(F.col("date_block_num"))
    arrived = F.unix_micros(F.col("received_at"))
    late = arrived >= end
    return (sales.groupBy("date_block_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, dates.whole_days_between_micros(arrived, end)))
        .alias("max_delay_days")))


def shop_activity(sales: DataFrame) -> DataFrame:
    """Lines, first and last month and active months per shop id as sent."""
    return sales.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date_block_num").alias("first_month"),
        F.max("date_block_num").alias("last_month"),
        F.count_distinct("date_block_num").cast("int").alias("active_months"))


def city_month_sales(clean: DataFrame, shop_cities: DataFrame) -> DataFrame:
    """Units, revenue and distinct shops per city and month.

    Lines are summed up per shop as sent before they meet the shop list, whose
    city belongs to that id; alias ids are merged afterwards.
    """
    by_shop = clean.groupBy("shop_id", "date_block_num").agg(
        F.sum("item_cnt_day").alias("units"),
        F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"))
    return (by_shop.join(shop_cities.select("shop_id", "city"), "shop_id", "left")
            .groupBy("city", "date_block_num").agg(
                F.sum("units").alias("units"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                F.count_distinct(shops.remap_shop_id(F.col("shop_id"))).alias("shops")))


def price_change_events(clean: DataFrame) -> DataFrame:
    """Modal price and units of each item and month sold, beside those of the last such month.

    Months with returns alone are left out.  An item's first month has no
    earlier one to compare with.
    """
    keys = ["item_id", "date_block_num"]
    priced = clean.groupBy(*keys, "item_price").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("item_cnt_day").alias("_units"),
        F.max(F.col("item_cnt_day") > 0).alias("_sold"))
    common = F.max_by("item_price", F.when(F.col("item_price").isNotNull(),
                                           F.struct("_rows", -F.col("item_price"))))
    months = (priced.groupBy(*keys).agg(common.alias("price"), F.sum("_units").alias("units"),
                                        F.max("_sold").alias("_sold"))
              .where("_sold").drop("_sold"))
    before = Window.partitionBy("item_id").orderBy("date_block_num")
    change = F.col("price") - F.col("previous_price")
    return (months.withColumns({
        "previous_month": F.lag("date_block_num").over(before),
        "previous_price": F.lag("price").over(before), "previous_units": F.lag("units").over(before)})
        .withColumns({"price_change": change, "relative_change": F.try_divide(change, F.col("previous_price"))}))


def shop_item_return_rates(clean_remapped: DataFrame) -> DataFrame:
    """Sold and returned units per shop, item and month, and whether most of the pair's sales came back."""
    count = F.col("item_cnt_day")
    pair = Window.partitionBy("shop_id", "item_id")

    def total(part: Column) -> Column:
        return F.coalesce(F.sum(F.when(part > 0, part)), F.lit(0.0))

    return (clean_remapped.groupBy("shop_id", "item_id", "date_block_num")
            .agg(total(count).alias("sold_units"), total(-count).alias("returned_units"))
            .withColumn("return_rate", F.try_divide("returned_units", "sold_units"))
            .withColumn("mostly_reversed",
                        F.sum("returned_units").over(pair) > 0.5 * F.sum("sold_units").over(pair)))


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a bounded top-n, never a full sort)."""
    return df.orderBy(*keys).limit(n)


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Errors of a forecast in all, per category and per city, beside a naive forecast.

    ``scored`` has ``category``, ``city``, ``actual``, ``prediction`` and ``previous``, the
    units of the month before.  One pass sums per category and city; the segments add up
    those few sums.
    """
    def squares(guess: str) -> Column:
        return F.sum(F.pow(F.col(guess) - F.col("actual"), 2))

    cells = scored.groupBy("category", "city").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("actual").alias("actual_units"),
        F.sum("prediction").alias("predicted_units"), squares("prediction").alias("model"),
        squares("previous").alias("previous"))
    segments = F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("segment")) for kind, name in (
        ("all", F.lit("all")), ("category", F.col("category")), ("city", F.col("city")))])
    return (cells.withColumn("_of", F.explode(segments)).groupBy("_of.kind", "_of.segment")
            .agg(F.sum("rows").alias("rows"), F.sum("actual_units").alias("actual_units"),
                 F.sum("predicted_units").alias("predicted_units"),
                 F.sqrt(F.sum("model") / F.sum("rows")).alias("model_rmse"),
                 F.sqrt(F.sum("previous") / F.sum("rows")).alias("previous_rmse")))


def sample_rows(df: DataFrame, keys: Sequence[str], n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) distinct rows, drawn by a seeded hash of the keys.

    The order depends only on the seed and the key values, never on
    partitioning; Spark keeps the n smallest hashes per partition and merges
    them, so no partition is gathered whole.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.orderBy(order, *keys).limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

_WELL_FORMED = ("coalesce(regexp_full_match(date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') "
                "AND try_strptime(date, '%d.%m.%Y') IS NOT NULL, false)")

ANOMALY_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE item_cnt_day < 0) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE item_cnt_day > 1000) AS BIGINT) AS bulk_counts,
       CAST(count(*) FILTER (WHERE item_price >= 50000) AS BIGINT) AS big_prices,
       CAST(count(*) FILTER (WHERE item_price < 0) AS BIGINT) AS negative_prices,
       CAST(count(*) FILTER (WHERE item_cnt_day IS NULL) AS BIGINT) AS null_counts,
       CAST(count(*) FILTER (WHERE item_price IS NULL) AS BIGINT) AS null_prices,
       CAST(count(*) FILTER (WHERE NOT {_WELL_FORMED}) AS BIGINT) AS malformed_dates,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_daily)) AS BIGINT)
         AS repeated_rows
FROM sales_daily"""

SALES_QUALITY_REPORT_SQL = f"""
SELECT s.date_block_num, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT {_WELL_FORMED}) AS BIGINT) AS malformed_dates,
       CAST(count(*) FILTER (WHERE item_price IS NULL) AS BIGINT) AS null_prices,
       CAST(count(*) FILTER (WHERE item_price < 0) AS BIGINT) AS negative_prices,
       CAST(count(*) FILTER (WHERE item_price >= 50000) AS BIGINT) AS big_prices,
       CAST(count(*) FILTER (WHERE item_cnt_day IS NULL) AS BIGINT) AS null_counts,
       CAST(count(*) FILTER (WHERE item_cnt_day > 1000) AS BIGINT) AS bulk_counts,
       CAST(count(*) FILTER (WHERE item_cnt_day < 0) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE sh.sid IS NULL) AS BIGINT) AS unknown_shops,
       CAST(count(*) FILTER (WHERE it.it_id IS NULL) AS BIGINT) AS unknown_items,
       CAST(count(*) FILTER (WHERE {_WELL_FORMED} AND item_cnt_day <= 1000
                                   AND item_price < 50000) AS BIGINT) AS clean_rows
FROM sales_daily s
LEFT JOIN shops sh ON s.shop_id = sh.sid
LEFT JOIN (SELECT DISTINCT it_id FROM item_catalog) it ON s.item_id = it.it_id
GROUP BY s.date_block_num"""

ORPHAN_SALES_SQL = """
SELECT 'item' AS kind, item_id AS id, CAST(count(*) AS BIGINT) AS rows,
       coalesce(sum(item_cnt_day), 0) AS units, min(date_block_num) AS first_month,
       max(date_block_num) AS last_month
FROM sales_daily WHERE item_id NOT IN (SELECT it_id FROM item_catalog) GROUP BY item_id
UNION ALL
SELECT 'shop', shop_id, CAST(count(*) AS BIGINT), coalesce(sum(item_cnt_day), 0),
       min(date_block_num), max(date_block_num)
FROM sales_daily WHERE shop_id NOT IN (SELECT sid FROM shops) GROUP BY shop_id"""

DUPLICATE_SALES_ROWS_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at,
       CAST(count(*) AS BIGINT) AS copies
FROM sales_daily
GROUP BY date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at
HAVING count(*) >= 2"""

BOX_STATS_SQL = """
WITH v AS (
  SELECT 'returns' AS series, item_cnt_day AS v FROM sales_daily WHERE item_cnt_day < 0
  UNION ALL SELECT 'sales', item_cnt_day FROM sales_daily WHERE item_cnt_day > 0
  UNION ALL SELECT 'prices', item_price FROM sales_daily WHERE item_price IS NOT NULL),
q AS (
  SELECT series, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY series),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
t AS (
  SELECT f.series, min(v.v) FILTER (WHERE v.v >= f.lo) AS lower_whisker,
         max(v.v) FILTER (WHERE v.v <= f.hi) AS upper_whisker,
         count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS outliers
  FROM f JOIN v ON v.series = f.series GROUP BY f.series)
SELECT s.series, CAST(coalesce(f.n, 0) AS BIGINT) AS n, f.q1, f.median, f.q3,
       t.lower_whisker, t.upper_whisker, CAST(t.outliers AS BIGINT) AS outliers
FROM (VALUES ('returns'), ('sales'), ('prices')) s(series)
LEFT JOIN f ON f.series = s.series LEFT JOIN t ON t.series = s.series"""

PRICE_HISTOGRAM_SQL = """
WITH s AS (SELECT item_price AS p FROM sales_daily
           WHERE item_price > 50000 AND item_price IS NOT NULL),
b AS (SELECT min(p) AS lo, max(p) AS hi, (max(p) - min(p)) / 10 AS w FROM s),
c AS (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((p - lo) / w), 9) END AS INTEGER)
             AS bin, count(*) AS rows
      FROM s, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * b.w AS bin_lo,
       b.lo + g.bin * b.w + b.w AS bin_hi, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM range(10) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE b.lo IS NOT NULL"""

LATE_ARRIVALS_SQL = """
WITH s AS (
  SELECT date_block_num, epoch_us(received_at) AS at_us,
         epoch_us(CAST(CAST(DATE '2013-01-01' + to_months(date_block_num + 1) AS DATE)
                       AS TIMESTAMP)) AS end_us
  FROM sales_daily)
SELECT date_block_num, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE at_us >= end_us) AS BIGINT) AS late_rows,
       CAST(max(CASE WHEN at_us >= end_us THEN floor((at_us - end_us) / 86400000000) END)
            AS INTEGER) AS max_delay_days
FROM s GROUP BY date_block_num"""

SHOP_ACTIVITY_SQL = """
SELECT shop_id, CAST(count(*) AS BIGINT) AS rows, min(date_block_num) AS first_month,
       max(date_block_num) AS last_month,
       CAST(count(DISTINCT date_block_num) AS INTEGER) AS active_months
FROM sales_daily GROUP BY shop_id"""

PRICE_HISTORY_SQL = "WITH " + PARSED_CTE + """
SELECT sale_date, item_price, CAST(count(*) AS BIGINT) AS lines
FROM parsed
WHERE sale_date IS NOT NULL AND item_id = 1 AND date_block_num = 4 AND item_price IS NOT NULL
GROUP BY sale_date, item_price"""

PAIR_SALES_SERIES_SQL = "WITH " + PANEL_CTES + """
SELECT date_block_num, item_cnt_M_sum FROM panel WHERE shop_id = 31 AND item_id = 1"""

SHOP_REVENUE_TREND_SQL = "WITH " + FEATURES_CTES + """
SELECT shop_id, date_block_num, max(shop_revenue_M_delta) AS shop_revenue_M_delta
FROM delta_rows WHERE shop_id IN (2, 10, 25) AND date_block_num <= 33
GROUP BY shop_id, date_block_num"""

CATEGORY_REVENUE_TREND_SQL = "WITH " + FEATURES_CTES + """
SELECT category, date_block_num, max(category_revenue_M_delta) AS category_revenue_M_delta
FROM delta_rows WHERE category IN ('movie', 'games', 'gifts')
GROUP BY category, date_block_num"""

CITY_MONTH_SALES_SQL = "WITH " + ENRICHED_SALES_CTES + """
SELECT city, date_block_num, sum(item_cnt_day) AS units,
       coalesce(sum(item_price * item_cnt_day), 0) AS revenue,
       CAST(count(DISTINCT shop_id) AS BIGINT) AS shops
FROM enriched_sales GROUP BY city, date_block_num"""
