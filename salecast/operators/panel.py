"""The monthly shop x item panel and its group statistics.

The panel has one row per month for every shop active that month paired with
every item active that month, sold or not; unsold pairs carry explicit zeros.

Scale notes.  Daily lines are collapsed once to pair-month sums
(:func:`monthly_sales`, a map-side combined aggregate); the active key lists
and the grid come from that much smaller table.  The grid pairs keys that share
only a month, so the shop side (bounded by shops x months) is broadcast after a
size check, and otherwise the item side is salted (:mod:`salecast.functions.sizing`).
The grid is hashed on ``item_id`` once; monthly sums, item labels and item
statistics are hashed alike and join it in place, which needs the setting
:data:`salecast.session.CO_PARTITION_CONF` at ``false``.  These joins look the smaller
tables up, so the grid's rows stream past them and are never sorted for a join.
Group percentiles are exact and computed from value histograms, so the flagship
shop or the best-selling item never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salecast.functions import sizing, stats
from salecast.operators.cleaning import CLEAN_CTES
from salecast.operators.dimensions import CATEGORY_CTES, ITEM_LABEL_CTE

KEYS = ["shop_id", "item_id", "date_block_num"]
# Default clipping bounds of the monthly unit sum and the mean units per line.
SUM_CLIP = (0.0, 40.0)
AVG_CLIP = (0.0, 20.0)
# Panel rows per task, so that sorting them with all their features fits in its memory.
TASK_ROWS = 500_000
# Daily lines per task, so that a task's sums fit in its memory however many lines there are.
TASK_LINES = 2_000_000
# Percentiles of daily line counts in the group statistics, as fractions.
GROUP_QUANTILES = {"10": 0.10, "25": 0.25, "75": 0.75, "90": 0.90}
# Group keys of the three statistics tables, in the order they are attached.
GROUP_KEYS = ("shop_id", "item_id", "category")


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Unit sum, mean units per line, plain mean price and line count per pair-month."""
    return (clean.groupBy(*KEYS).agg(
        F.sum("item_cnt_day").alias("item_cnt_M_sum"),
        F.avg("item_cnt_day").alias("item_cnt_M_avg"),
        F.avg("item_price").alias("item_price_M_avg"),
        F.count(F.lit(1)).alias("lines")))


def line_tasks(sales: DataFrame) -> int:
    """Partitions for the sums of daily lines, by their number."""
    return max(int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-sales.count() // TASK_LINES))


def line_histogram(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Clean lines collapsed to (shop, item, month, count value) buckets.

    Each bucket carries its number of lines and the sum and count of their
    non-null prices.  Every monthly aggregate of the panel flow (pair sums and
    the shop, item and category statistics) derives from this one pass over the
    fact table.  With ``tasks`` the lines are dealt over so many partitions by shop,
    item and month, so the pair sums need no further shuffle.
    """
    lines = clean if tasks is None else clean.repartition(tasks, *KEYS)
    return lines.groupBy(*KEYS, "item_cnt_day").agg(
        F.count(F.lit(1)).alias("_w"),
        F.sum("item_price").alias("_price_sum"),
        F.count("item_price").alias("_price_n"))


def monthly_sales_from_histogram(hist: DataFrame) -> DataFrame:
    """:func:`monthly_sales` computed from :func:`line_histogram` buckets."""
    agg = hist.groupBy(*KEYS).agg(
        F.sum(F.col("item_cnt_day") * F.col("_w")).alias("item_cnt_M_sum"),
        F.sum("_w").alias("lines"),
        F.sum("_price_sum").alias("_ps"), F.sum("_price_n").alias("_pn"))
    return agg.select(*KEYS, "item_cnt_M_sum",
                      (F.col("item_cnt_M_sum") / F.col("lines")).alias("item_cnt_M_avg"),
                      F.try_divide(F.col("_ps"), F.col("_pn")).alias("item_price_M_avg"),
                      "lines")


def active_keys(clean: DataFrame) -> DataFrame:
    """Distinct active shops and items per month and the grid size they imply.

    ``clean`` may be the clean lines or their pair-month sums.
    """
    return (clean.groupBy("date_block_num").agg(
        F.count_distinct("shop_id").alias("shops"),
        F.count_distinct("item_id").alias("items"))
        .withColumn("grid_rows", F.col("shops") * F.col("items")))


def panel_tasks(sold: DataFrame) -> int:
    """Partitions for the panel of ``sold``, by the rows of its grid.

    The lists that the grid comes from are small, so their size says nothing about it.
    """
    rows = active_keys(sold).agg(F.sum("grid_rows")).first()[0] or 0
    return max(int(sold.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def by_item(table: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash a table on ``item_id``, as the panel is hashed; ``tasks`` is the panel's number of partitions."""
    return table.repartition("item_id") if tasks is None else table.repartition(tasks, "item_id")


def looked_up(table: DataFrame, tasks: int | None = None) -> DataFrame:
    """A table to join to the panel: hashed as the panel is, and held in memory by each task.

    A task's part has at most as many rows as its part of the panel.
    """
    return by_item(table, tasks).hint("shuffle_hash")


def monthly_grid(sold: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every shop active in a month paired with every item active that month.

    ``sold`` is any table with ``shop_id``, ``item_id`` and ``date_block_num``
    of the active lines (daily lines or the monthly sums).
    """
    shops_m = sold.select("date_block_num", "shop_id").distinct()
    # The grid keeps this partitioning, so what is joined to it later moves and it doesn't.
    items_m = by_item(sold.select("date_block_num", "item_id").distinct(), tasks)
    return (sizing.expand_by_key(shops_m, items_m, ["date_block_num"])
            .select(*KEYS))


def latest_keys(sold: DataFrame, pairs: DataFrame, broadcast_shops: bool = False) -> DataFrame:
    """Each pair's last month in the grid of ``sold``, without building it; other pairs are left out."""
    shops_m = sold.select("date_block_num", "shop_id").distinct()
    items_m = sold.select("date_block_num", "item_id").distinct()
    return (pairs.join(items_m, "item_id")
            .join(F.broadcast(shops_m) if broadcast_shops else shops_m, ["date_block_num", "shop_id"], "left_semi")
            .groupBy("shop_id", "item_id").agg(F.max("date_block_num").alias("date_block_num"))
            .select(*KEYS))


def _clip(col, bounds):
    lo, hi = bounds
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def zero_filled_panel(monthly: DataFrame, tasks: int | None = None,
                      keys: DataFrame | None = None) -> DataFrame:
    """Grid rows with the monthly sums, 0 where the pair did not sell; unclipped.

    ``keys`` names the grid rows that are wanted, by default all.
    """
    grid = monthly_grid(monthly, tasks) if keys is None else by_item(keys, tasks)
    sums = looked_up(monthly.select(*KEYS, "item_cnt_M_sum", "item_cnt_M_avg", "item_price_M_avg"), tasks)
    return grid.join(sums, KEYS, "left").select(
        *KEYS,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          for c in ("item_cnt_M_sum", "item_cnt_M_avg", "item_price_M_avg")])


def monthly_panel(monthly: DataFrame, item_labels: DataFrame,
                  sum_clip=SUM_CLIP, avg_clip=AVG_CLIP, tasks: int | None = None,
                  keys: DataFrame | None = None) -> DataFrame:
    """The zero-filled, clipped panel with each item's category id and label.

    ``monthly`` is :func:`monthly_sales` of the clean, shop-remapped lines;
    ``item_labels`` is the item-category lookup.  Items missing from the
    catalogue get a NULL category id and the label ``'unknown'``.  ``keys`` are
    the rows wanted, by default all.
    """
    panel = zero_filled_panel(monthly, tasks, keys)
    labels = looked_up(item_labels.select("item_id", "category_id", "category"), tasks)
    return (panel.join(labels, "item_id", "left")
            .select(*KEYS, "category_id",
                    F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
                    _clip(F.col("item_cnt_M_sum"), sum_clip).alias("item_cnt_M_sum"),
                    _clip(F.col("item_cnt_M_avg"), avg_clip).alias("item_cnt_M_avg"),
                    "item_price_M_avg"))


def clip_quantiles(panel_unclipped: DataFrame, monthly: DataFrame, low: float = 0.01,
                   high: float = 0.99) -> DataFrame:
    """Clip monthly sums and means at their own ``low`` and ``high`` percentiles.

    The bounds are exact percentiles over all panel rows.  Nearly all of those
    are unsold pairs, so the histogram comes from the pairs sold (``monthly``)
    and one bucket of zeros for the rest of the grid; the panel is built once.
    """
    spark = monthly.sparkSession
    rows, sold = (active_keys(monthly).agg(F.sum("grid_rows")).first()[0] or 0), monthly.count()
    unsold = spark.createDataFrame([(0.0, rows - sold)], "value double, _w long")
    bounds = {}
    for column in ("item_cnt_M_sum", "item_cnt_M_avg"):
        hist = (monthly.groupBy(F.coalesce(column, F.lit(0.0)).alias("value"))
                .agg(F.count(F.lit(1)).alias("_w")).union(unsold)
                .groupBy("value").agg(F.sum("_w").alias("_w")))
        got = stats.global_percentiles(hist, "value", "_w", {"lo": low, "hi": high})
        bounds[column] = (got["lo"], got["hi"])
    return panel_unclipped.select(
        *KEYS, *[_clip(F.col(c), bounds[c]).alias(c) for c in bounds])


def group_month_stats_from_histogram(hist: DataFrame, key: str) -> DataFrame:
    """Monthly statistics per ``key`` from :func:`line_histogram` buckets.

    Columns are ``{key}_item_cnt_M_sum``, ``_avg``, ``_10``, ``_25``, ``_75``,
    ``_90`` and ``{key}_item_price_M_avg``.
    Buckets are merged to (month, key, count value), then every statistic is
    derived in one more pass; no group's lines are ever gathered.
    """
    p = f"{key}_item_cnt_M"
    merged = hist.groupBy("date_block_num", key, "item_cnt_day").agg(
        F.sum("_w").alias("_w"), F.sum("_price_sum").alias("_price_sum"),
        F.sum("_price_n").alias("_price_n"))
    extra = [F.sum(F.col("item_cnt_day") * F.col("_w")).alias("_sum"),
             F.sum("_w").alias("_n"),
             F.sum("_price_sum").alias("_ps"),
             F.sum("_price_n").alias("_pn")]
    out = stats.percentiles_from_histogram(
        merged, ["date_block_num", key], "item_cnt_day", "_w",
        {f"{p}_{k}": q for k, q in GROUP_QUANTILES.items()}, extra_aggs=extra)
    return out.select(
        "date_block_num", key,
        F.col("_sum").alias(f"{p}_sum"),
        (F.col("_sum") / F.col("_n")).alias(f"{p}_avg"),
        *[F.col(f"{p}_{k}") for k in GROUP_QUANTILES],
        F.try_divide(F.col("_ps"), F.col("_pn")).alias(f"{key}_item_price_M_avg"))


def stat_columns(key: str) -> list[str]:
    p = f"{key}_item_cnt_M"
    return ([f"{p}_sum", f"{p}_avg"] + [f"{p}_{k}" for k in GROUP_QUANTILES]
            + [f"{key}_item_price_M_avg"])


def panel_group_stats(panel: DataFrame, shop_stats: DataFrame, item_stats: DataFrame,
                      category_stats: DataFrame, broadcast_shops: bool = False,
                      tasks: int | None = None) -> DataFrame:
    """Attach the three monthly statistics tables to every panel row, 0 if none.

    Category statistics have a row per month and label of a fixed list and are
    broadcast, so the few labels never decide where panel rows go.  The caller
    says whether the shop list is small enough for the same.
    """
    out = panel
    for key, table in zip(GROUP_KEYS, (shop_stats, item_stats, category_stats)):
        small = key == "category" or (key == "shop_id" and broadcast_shops)
        table = F.broadcast(table) if small else looked_up(table, tasks) if key == "item_id" else table
        out = out.join(table, ["date_block_num", key], "left")
    stat_cols = [c for key in GROUP_KEYS for c in stat_columns(key)]
    return out.select(*panel.columns,
                      *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in stat_cols])


def panel_size_by_month(panel: DataFrame) -> DataFrame:
    """Panel rows, rows with units sold and clipped units per month."""
    return panel.groupBy("date_block_num").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_if(F.col("item_cnt_M_sum") > 0).alias("sold_rows"),
        F.sum("item_cnt_M_sum").alias("units"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.  Builds on the cleaning and
# category CTEs; ``PANEL_CTES`` defines monthly, grid, panel_raw and panel.

MONTHLY_CTE = """
monthly AS (
  SELECT shop_id, item_id, date_block_num,
         sum(item_cnt_day) AS item_cnt_M_sum, avg(item_cnt_day) AS item_cnt_M_avg,
         avg(item_price) AS item_price_M_avg, count(*) AS lines
  FROM clean_remapped GROUP BY shop_id, item_id, date_block_num)"""

GRID_CTE = """
grid AS (
  SELECT s.shop_id, i.item_id, s.date_block_num
  FROM (SELECT DISTINCT date_block_num, shop_id FROM clean_remapped) s
  JOIN (SELECT DISTINCT date_block_num, item_id FROM clean_remapped) i
    ON s.date_block_num = i.date_block_num)"""

PANEL_CTES = CLEAN_CTES + "," + CATEGORY_CTES + "," + ITEM_LABEL_CTE + "," + MONTHLY_CTE + \
    "," + GRID_CTE + """,
panel_raw AS (
  SELECT g.shop_id, g.item_id, g.date_block_num, il.category_id,
         coalesce(il.category, 'unknown') AS category,
         coalesce(m.item_cnt_M_sum, 0) AS item_cnt_M_sum,
         coalesce(m.item_cnt_M_avg, 0) AS item_cnt_M_avg,
         coalesce(m.item_price_M_avg, 0) AS item_price_M_avg
  FROM grid g
  LEFT JOIN monthly m ON g.shop_id = m.shop_id AND g.item_id = m.item_id
                     AND g.date_block_num = m.date_block_num
  LEFT JOIN item_labels il ON g.item_id = il.item_id),
panel AS (
  SELECT shop_id, item_id, date_block_num, category_id, category,
         least(greatest(item_cnt_M_sum, 0), 40) AS item_cnt_M_sum,
         least(greatest(item_cnt_M_avg, 0), 20) AS item_cnt_M_avg,
         item_price_M_avg
  FROM panel_raw)"""


def _stats_cte(key: str, source: str) -> str:
    p = f"{key}_item_cnt_M"
    qs = ",\n         ".join(
        f"quantile_cont(item_cnt_day, {q}) AS {p}_{k}" for k, q in GROUP_QUANTILES.items())
    return f"""
{key}_stats AS (
  SELECT date_block_num, {key},
         sum(item_cnt_day) AS {p}_sum, avg(item_cnt_day) AS {p}_avg,
         {qs},
         avg(item_price) AS {key}_item_price_M_avg
  FROM {source} GROUP BY date_block_num, {key})"""


ENRICHED_CTE = """
enriched AS (
  SELECT c.*, il.category FROM clean_remapped c LEFT JOIN item_labels il
    ON c.item_id = il.item_id)"""

STATS_CTES = ENRICHED_CTE + "," + _stats_cte("shop_id", "clean_remapped") + "," + \
    _stats_cte("item_id", "clean_remapped") + "," + \
    _stats_cte("category", "(SELECT * FROM enriched WHERE category IS NOT NULL)")

_STAT_SELECT = ",\n  ".join(
    f"coalesce({key}_stats.{c}, 0) AS {c}" for key in GROUP_KEYS for c in stat_columns(key))

PANEL_STATS_CTES = PANEL_CTES + "," + STATS_CTES + f""",
panel_stats AS (
  SELECT panel.*,
  {_STAT_SELECT}
  FROM panel
  LEFT JOIN shop_id_stats ON panel.date_block_num = shop_id_stats.date_block_num
                         AND panel.shop_id = shop_id_stats.shop_id
  LEFT JOIN item_id_stats ON panel.date_block_num = item_id_stats.date_block_num
                         AND panel.item_id = item_id_stats.item_id
  LEFT JOIN category_stats ON panel.date_block_num = category_stats.date_block_num
                          AND panel.category = category_stats.category)"""

MONTHLY_SALES_SQL = "WITH " + CLEAN_CTES + "," + MONTHLY_CTE + """
SELECT shop_id, item_id, date_block_num, item_cnt_M_sum, item_cnt_M_avg, item_price_M_avg,
       CAST(lines AS BIGINT) AS lines
FROM monthly"""

ACTIVE_KEYS_SQL = "WITH " + CLEAN_CTES + """
SELECT date_block_num, CAST(count(DISTINCT shop_id) AS BIGINT) AS shops,
       CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       CAST(count(DISTINCT shop_id) * count(DISTINCT item_id) AS BIGINT) AS grid_rows
FROM clean_remapped GROUP BY date_block_num"""

MONTHLY_GRID_SQL = "WITH " + CLEAN_CTES + "," + GRID_CTE + """
SELECT shop_id, item_id, date_block_num FROM grid"""

MONTHLY_PANEL_SQL = "WITH " + PANEL_CTES + """
SELECT * FROM panel"""

SHOP_MONTH_STATS_SQL = "WITH " + CLEAN_CTES + "," + _stats_cte("shop_id", "clean_remapped") + """
SELECT * FROM shop_id_stats"""

ITEM_MONTH_STATS_SQL = "WITH " + CLEAN_CTES + "," + _stats_cte("item_id", "clean_remapped") + """
SELECT * FROM item_id_stats"""

CATEGORY_MONTH_STATS_SQL = "WITH " + CLEAN_CTES + "," + CATEGORY_CTES + "," + ITEM_LABEL_CTE + \
    "," + STATS_CTES + """
SELECT * FROM category_stats"""

PANEL_GROUP_STATS_SQL = "WITH " + PANEL_STATS_CTES + """
SELECT * FROM panel_stats"""

PANEL_SIZE_BY_MONTH_SQL = "WITH " + PANEL_CTES + """
SELECT date_block_num, CAST(count(*) AS BIGINT) AS panel_rows,
       CAST(count(*) FILTER (WHERE item_cnt_M_sum > 0) AS BIGINT) AS sold_rows,
       sum(item_cnt_M_sum) AS units
FROM panel GROUP BY date_block_num"""

CLIP_QUANTILES_SQL = "WITH " + PANEL_CTES + """,
b AS (SELECT quantile_cont(item_cnt_M_sum, 0.01) AS s_lo, quantile_cont(item_cnt_M_sum, 0.99) AS s_hi,
             quantile_cont(item_cnt_M_avg, 0.01) AS a_lo, quantile_cont(item_cnt_M_avg, 0.99) AS a_hi
      FROM panel_raw)
SELECT shop_id, item_id, date_block_num,
       least(greatest(item_cnt_M_sum, s_lo), s_hi) AS item_cnt_M_sum,
       least(greatest(item_cnt_M_avg, a_lo), a_hi) AS item_cnt_M_avg
FROM panel_raw, b"""
