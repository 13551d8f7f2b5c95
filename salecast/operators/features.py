"""Monthly features on the combined history + forecast frame.

All pair- and item-level features are window functions partitioned by
``item_id`` or ``(shop_id, item_id)``.  The frame is hash-partitioned on
``item_id`` once, which satisfies both partitionings, so every window of a
feature job runs on that one exchange.  A partition holds one item's rows
(at most shops x months), however many daily lines the item had.  Shop and
category means are tiny ``groupBy`` results (bounded by the shop list and the
fixed label list) joined back by broadcast; a window on so few keys would put
most of the frame in a handful of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salecast.functions import calendar
from salecast.operators.forecast import COMBINED_CTES, MEASURE_COLUMNS
from salecast.operators.panel import KEYS

# Revenue proxies: name -> (mean price column, summed count column).
REVENUES = {
    "shop_item_revenue_M": ("item_price_M_avg", "item_cnt_M_sum"),
    "shop_revenue_M": ("shop_id_item_price_M_avg", "shop_id_item_cnt_M_sum"),
    "item_revenue_M": ("item_id_item_price_M_avg", "item_id_item_cnt_M_sum"),
    "category_revenue_M": ("category_item_price_M_avg", "category_item_cnt_M_sum"),
}
# Rows over which each revenue proxy is averaged.
REVENUE_GROUPS = {
    "shop_item_revenue_M": ["shop_id", "item_id"],
    "shop_revenue_M": ["shop_id"],
    "item_revenue_M": ["item_id"],
    "category_revenue_M": ["category"],
}
DELTA_COLUMNS = [f"{r}_delta" for r in REVENUES]
INTERVAL_COLUMNS = ["shop_item_first_sale", "item_first_sale", "item_last_sale",
                    "shop_item_last_sale"]
# Lag offsets in rows (or months for calendar lags).
LAGS = (1, 2, 3, 4, 5, 6, 12)
# Columns whose earlier values become features: the four deltas and 24 measures.
LAGGED_COLUMNS = DELTA_COLUMNS + MEASURE_COLUMNS
FEATURE_BASE_COLUMNS = (KEYS + ["category", "city"] + INTERVAL_COLUMNS + DELTA_COLUMNS
                        + MEASURE_COLUMNS)
LABEL = "label"



def _pair():
    # The item comes first, so that rows sorted for pairs are sorted for items, too.
    return Window.partitionBy("item_id", "shop_id")


def _item():
    return Window.partitionBy("item_id")


def partition_by_item(frame: DataFrame) -> DataFrame:
    """Hash-partition a monthly frame on item_id for the pair and item windows."""
    return frame.repartition("item_id")


def revenues(frame: DataFrame) -> DataFrame:
    """Add the four revenue proxies: a mean price times a summed count."""
    return frame.withColumns({r: F.col(p) * F.col(c) for r, (p, c) in REVENUES.items()})


def revenue_means(frame: DataFrame, fit_before: int | None = None,
                  broadcast_shop_means: bool = True) -> DataFrame:
    """Add ``{revenue}_avg``: the mean of each proxy over its pair, shop, item or category.

    With ``fit_before`` set, a mean only uses rows of months before it, and a
    group without such rows gets 0, so no later month can move an earlier
    feature.  Category means (at most one row per label of the fixed label list
    plus 'unknown') are always broadcast; shop means are broadcast when
    ``broadcast_shop_means`` says the shop list passed its size check, and are
    otherwise joined by a shuffle.
    """
    def masked(r: str) -> Column:
        return F.col(r) if fit_before is None else F.when(
            F.col("date_block_num") < fit_before, F.col(r))

    out = frame.withColumns({
        "shop_item_revenue_M_avg": F.avg(masked("shop_item_revenue_M")).over(_pair()),
        "item_revenue_M_avg": F.avg(masked("item_revenue_M")).over(_item()),
    })
    # One pass over the frame gives the sums of both: a row per shop and label.
    wide_groups = ("shop_revenue_M", "category_revenue_M")
    sums = frame.groupBy("shop_id", "category").agg(*[
        e for r in wide_groups for e in (F.sum(masked(r)).alias(f"{r}_sum"), F.count(masked(r)).alias(f"{r}_n"))])
    for r in wide_groups:
        key = REVENUE_GROUPS[r]
        means = sums.groupBy(*key).agg(F.try_divide(F.sum(f"{r}_sum"), F.sum(f"{r}_n")).alias(f"{r}_avg"))
        if r == "category_revenue_M" or broadcast_shop_means:
            means = F.broadcast(means)
        out = out.join(means, key, "left")
    return out.withColumns({f"{r}_avg": F.coalesce(F.col(f"{r}_avg"), F.lit(0.0))
                            for r in REVENUES})


def revenue_deltas(frame_with_means: DataFrame) -> DataFrame:
    """Add ``{revenue}_delta = (revenue - mean) / mean``, 0 when the mean is 0."""
    deltas = {}
    for r in REVENUES:
        mean = F.col(f"{r}_avg")
        deltas[f"{r}_delta"] = F.coalesce(
            F.when(mean == 0, F.lit(0.0)).otherwise((F.col(r) - mean) / mean), F.lit(0.0))
    return frame_with_means.withColumns(deltas)


def recency_intervals(frame: DataFrame) -> dict[str, Column]:
    """Months since first appearance and since the latest earlier sale."""
    month = F.col("date_block_num")
    sold_month = F.when(F.col("item_cnt_M_sum") != 0, month)
    before = Window.unboundedPreceding

    def since_last(window) -> Column:
        earlier = window.orderBy("date_block_num").rangeBetween(before, -1)
        return F.coalesce(month - F.max(sold_month).over(earlier), F.lit(0)).cast("int")

    return {
        "shop_item_first_sale": (month - F.min(month).over(_pair())).cast("int"),
        "item_first_sale": (month - F.min(month).over(_item())).cast("int"),
        "item_last_sale": since_last(_item()),
        "shop_item_last_sale": since_last(_pair()),
    }


def row_lags(columns, lags=LAGS, suffix: str = "_lag") -> dict[str, Column]:
    """``{col}{suffix}{n}``: the pair's value n rows earlier by month, else 0."""
    ordered = _pair().orderBy("date_block_num")
    return {f"{c}{suffix}{n}": F.coalesce(F.lag(c, n).over(ordered), F.lit(0.0))
            for c in columns for n in lags}


def calendar_lags(columns, lags=LAGS, suffix: str = "_cal") -> dict[str, Column]:
    """``{col}{suffix}{n}``: the pair's value exactly n months earlier, else 0."""
    out = {}
    for c in columns:
        for n in lags:
            frame = _pair().orderBy("date_block_num").rangeBetween(-n, -n)
            out[f"{c}{suffix}{n}"] = F.coalesce(F.max(c).over(frame), F.lit(0.0))
    return out


def calendar_columns() -> dict[str, Column]:
    block = F.col("date_block_num")
    return {"month": calendar.month_of_year(block),
            "days_per_month": calendar.days_per_month(block)}


def calendar_features(frame: DataFrame) -> DataFrame:
    """Calendar attributes of every month index present in the frame."""
    block = F.col("date_block_num")
    return (frame.select("date_block_num").distinct()
            .select("date_block_num", *[e.alias(n) for n, e in calendar_columns().items()],
                    calendar.block_year(block).alias("year"),
                    calendar.block_start_date(block).alias("month_start")))


def feature_base(combined: DataFrame, fit_before: int | None = None,
                 partitioned: bool = False, broadcast_shop_means: bool = True) -> DataFrame:
    """The 37-column feature base: keys, category, city, intervals, deltas, measures.

    ``partitioned`` says the frame is already hash-partitioned on item_id.
    """
    framed = combined if partitioned else partition_by_item(combined)
    scaled = revenue_deltas(revenue_means(revenues(framed), fit_before, broadcast_shop_means))
    return scaled.select(*KEYS, "category", "city",
                         *[e.alias(n) for n, e in recency_intervals(scaled).items()],
                         *DELTA_COLUMNS, *MEASURE_COLUMNS)


def model_table(base: DataFrame, lags=LAGS) -> DataFrame:
    """Keys, 204 features and the label (the clipped monthly unit sum).

    Features: category, city, the four intervals, 196 row lags of the deltas
    and measures, month of year and month length.  Same-month measures and
    deltas are left out.  All lags come from one window in one ``select``.
    """
    lagged = row_lags(LAGGED_COLUMNS, lags)
    return base.select(
        *KEYS, "category", "city", *INTERVAL_COLUMNS,
        *[e.alias(n) for n, e in lagged.items()],
        *[e.alias(n) for n, e in calendar_columns().items()],
        F.col("item_cnt_M_sum").alias(LABEL))


def feature_columns(lags=LAGS) -> list[str]:
    """Names of the model features in model-table order."""
    return (["category", "city"] + INTERVAL_COLUMNS
            + [f"{c}_lag{n}" for c in LAGGED_COLUMNS for n in lags]
            + ["month", "days_per_month"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) on top of ``COMBINED_CTES``.

def _features_ctes(fit_before: int | None) -> str:
    def m(r):
        return r if fit_before is None else \
            f"CASE WHEN date_block_num < {fit_before} THEN {r} END"
    rev = ", ".join(f"{p} * {c} AS {r}" for r, (p, c) in REVENUES.items())
    means = ",\n         ".join(
        f"coalesce(avg({m(r)}) OVER (PARTITION BY {', '.join(REVENUE_GROUPS[r])}), 0) AS {r}_avg"
        for r in REVENUES)
    deltas = ",\n         ".join(
        f"CASE WHEN {r}_avg = 0 THEN 0 ELSE ({r} - {r}_avg) / {r}_avg END AS {r}_delta"
        for r in REVENUES)
    return COMBINED_CTES + f""",
revenue_rows AS (SELECT *, {rev} FROM combined),
mean_rows AS (
  SELECT *,
         {means}
  FROM revenue_rows),
delta_rows AS (
  SELECT *,
         {deltas}
  FROM mean_rows),
base AS (
  SELECT shop_id, item_id, date_block_num, category, city,
         CAST(date_block_num - min(date_block_num) OVER (PARTITION BY shop_id, item_id)
              AS INTEGER) AS shop_item_first_sale,
         CAST(date_block_num - min(date_block_num) OVER (PARTITION BY item_id)
              AS INTEGER) AS item_first_sale,
         CAST(coalesce(date_block_num - max(CASE WHEN item_cnt_M_sum <> 0
                                                THEN date_block_num END)
              OVER (PARTITION BY item_id ORDER BY date_block_num
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS INTEGER) AS item_last_sale,
         CAST(coalesce(date_block_num - max(CASE WHEN item_cnt_M_sum <> 0
                                                THEN date_block_num END)
              OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS INTEGER) AS shop_item_last_sale,
         {", ".join(DELTA_COLUMNS)}, {", ".join(MEASURE_COLUMNS)}
  FROM delta_rows)"""


FEATURES_CTES = _features_ctes(None)

REVENUES_SQL = "WITH " + FEATURES_CTES + f"""
SELECT shop_id, item_id, date_block_num, {", ".join(REVENUES)} FROM revenue_rows"""

REVENUE_MEANS_SQL = "WITH " + FEATURES_CTES + f"""
SELECT shop_id, item_id, date_block_num, {", ".join(r + "_avg" for r in REVENUES)}
FROM mean_rows"""

REVENUE_DELTAS_SQL = "WITH " + FEATURES_CTES + f"""
SELECT shop_id, item_id, date_block_num, {", ".join(DELTA_COLUMNS)} FROM delta_rows"""

LEAK_FREE_REVENUE_DELTAS_SQL = "WITH " + _features_ctes(33) + f"""
SELECT shop_id, item_id, date_block_num, {", ".join(DELTA_COLUMNS)} FROM delta_rows"""

PAIR_FIRST_SALE_SQL = "WITH " + FEATURES_CTES + """
SELECT shop_id, item_id, date_block_num, shop_item_first_sale FROM base"""

ITEM_FIRST_SALE_SQL = "WITH " + FEATURES_CTES + """
SELECT shop_id, item_id, date_block_num, item_first_sale FROM base"""

PAIR_LAST_SALE_SQL = "WITH " + FEATURES_CTES + """
SELECT shop_id, item_id, date_block_num, shop_item_last_sale FROM base"""

ITEM_LAST_SALE_SQL = "WITH " + FEATURES_CTES + """
SELECT shop_id, item_id, date_block_num, item_last_sale FROM base"""

FEATURE_BASE_SQL = "WITH " + FEATURES_CTES + "\nSELECT * FROM base"

COUNT_LAGS_SQL = "WITH " + COMBINED_CTES + "\nSELECT shop_id, item_id, date_block_num, " + \
    ", ".join(f"coalesce(lag(item_cnt_M_sum, {n}) OVER (PARTITION BY shop_id, item_id "
              f"ORDER BY date_block_num), 0) AS item_cnt_M_sum_lag{n}" for n in LAGS) + \
    "\nFROM combined"

CALENDAR_COUNT_LAGS_SQL = "WITH " + COMBINED_CTES + "\nSELECT c.shop_id, c.item_id, " \
    "c.date_block_num, " + ", ".join(
        f"coalesce(l{n}.item_cnt_M_sum, 0) AS item_cnt_M_sum_cal{n}" for n in LAGS) + \
    "\nFROM combined c " + " ".join(
        f"LEFT JOIN combined l{n} ON l{n}.shop_id = c.shop_id AND l{n}.item_id = c.item_id "
        f"AND l{n}.date_block_num = c.date_block_num - {n}" for n in LAGS)

CALENDAR_FEATURES_SQL = "WITH " + COMBINED_CTES + """
SELECT date_block_num, CAST(date_block_num % 12 + 1 AS INTEGER) AS month,
       CAST([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][date_block_num % 12 + 1] AS DOUBLE)
         / 30 AS days_per_month,
       CAST(2013 + date_block_num // 12 AS INTEGER) AS year,
       CAST(DATE '2013-01-01' + to_months(date_block_num) AS DATE) AS month_start
FROM (SELECT DISTINCT date_block_num FROM combined)"""

MODEL_TABLE_SQL = "WITH " + FEATURES_CTES + "\nSELECT shop_id, item_id, date_block_num, " \
    "category, city, " + ", ".join(INTERVAL_COLUMNS) + ", " + ", ".join(
        f"coalesce(lag({c}, {n}) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num),"
        f" 0) AS {c}_lag{n}" for c in LAGGED_COLUMNS for n in LAGS) + \
    ", CAST(date_block_num % 12 + 1 AS INTEGER) AS month, " \
    "CAST([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][date_block_num % 12 + 1] AS DOUBLE)" \
    " / 30 AS days_per_month, item_cnt_M_sum AS label\nFROM base"
