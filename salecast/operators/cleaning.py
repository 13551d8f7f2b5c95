"""Cleaning of the daily sales feed.

The rules, applied in this order by :func:`clean_sales`:

1. dates are parsed; rows with malformed date text are set aside, unchanged, in
   a quarantine (:func:`split_by_date`);
2. oversized lines are dropped: a line is kept when ``item_cnt_day <= 1000`` and
   ``item_price < 50000``; returns (negative counts) stay and a missing count or
   price drops the line (:func:`filter_outliers`);
3. a negative price, a recording error, is replaced by the most frequent
   non-negative price of the same item and month among the kept lines, lowest
   on ties, or NULL when there is none (:func:`impute_price_mode`).

Shop ids stay as sent; :func:`remap_shop_ids` merges alias ids where a job needs
one id per store.  None of these steps shuffles the fact table: the modal
prices come from a two-level, map-side combined aggregate, and only the rare
negative-price lines are joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salecast.functions import dates, shops, sizing, stats

# Default outlier limits: largest daily count kept, and the price that is too big.
MAX_DAILY_COUNT = 1000.0
PRICE_LIMIT = 50000.0

SALES_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price",
                 "item_cnt_day", "received_at"]
TYPED_COLUMNS = ["sale_date", "date_block_num", "shop_id", "item_id", "item_price",
                 "item_cnt_day", "received_at"]


def split_by_date(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine): rows with well-formed dates get ``sale_date``.

    The quarantine holds the other rows with all input columns unchanged.
    Every input row lands in exactly one of the two.
    """
    parsed = sales.withColumn("sale_date", dates.parse_sale_date(F.col("date")))
    typed = parsed.where(F.col("sale_date").isNotNull()).select(*TYPED_COLUMNS)
    quarantine = parsed.where(F.col("sale_date").isNull()).select(*sales.columns)
    return typed, quarantine


def outlier_mask(max_count: float = MAX_DAILY_COUNT, price_limit: float = PRICE_LIMIT):
    """Row condition of lines that are kept; NULL count or price fails it."""
    keep = (F.col("item_cnt_day") <= max_count) & (F.col("item_price") < price_limit)
    return F.coalesce(keep, F.lit(False))


def filter_outliers(sales: DataFrame, max_count: float = MAX_DAILY_COUNT,
                    price_limit: float = PRICE_LIMIT) -> DataFrame:
    """Lines with ``item_cnt_day <= max_count`` and ``item_price < price_limit``."""
    return sales.where(outlier_mask(max_count, price_limit))


def price_mode(kept: DataFrame) -> DataFrame:
    """Modal non-negative price per (item_id, date_block_num) and its row count."""
    valid = kept.where(F.col("item_price") >= 0).select("item_id", "date_block_num",
                                                        "item_price")
    return stats.mode_by_group(valid, ["item_id", "date_block_num"], "item_price",
                               "price_mode", "mode_rows")


def by_price_sign(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines to keep as they are, lines with a negative price)."""
    negative = F.coalesce(F.col("item_price") < 0, F.lit(False))
    return kept.where(~negative), kept.where(negative)


def impute_price_mode(kept: DataFrame) -> DataFrame:
    """Replace negative prices by the modal price of the item and month."""
    return repair_prices(*by_price_sign(kept))


def repair_prices(good: DataFrame, bad: DataFrame) -> DataFrame:
    """All lines, those of ``bad`` with the modal price that their item and month has in ``good``.

    The lines of ``good`` pass through untouched, and modes are computed only for the
    items and months that hold a negative price, so the bulk of the lines never moves.
    """
    cols = good.columns
    wanted = bad.select("item_id", "date_block_num").distinct()
    if sizing.fits_broadcast(wanted):
        wanted = F.broadcast(wanted)
    peers = good.join(wanted, ["item_id", "date_block_num"], "left_semi")
    modes = price_mode(peers).select("item_id", "date_block_num", "price_mode")
    repaired = (bad.join(modes, ["item_id", "date_block_num"], "left")
                .withColumn("item_price", F.col("price_mode"))
                .select(*cols))
    return good.unionByName(repaired)


def clean_sales(sales: DataFrame, max_count: float = MAX_DAILY_COUNT,
                price_limit: float = PRICE_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantine) of the raw feed; shop ids stay as sent.

    Parsing dates takes most of the time, so it comes after the tests of numbers: the
    passes that look for the rare negative prices then parse next to none.
    """
    kept = by_price_sign(filter_outliers(sales, max_count, price_limit))
    return repair_prices(*[split_by_date(lines)[0] for lines in kept]), split_by_date(sales)[1]


def remap_shop_ids(df: DataFrame, column: str = "shop_id",
                   aliases: dict[int, int] | None = None) -> DataFrame:
    """Merge alias shop ids of one store into the id kept for it."""
    return df.withColumn(column, shops.remap_shop_id(F.col(column), aliases))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw table ``sales_daily``.  The CTEs compose:
# later modules build on ``clean_rows`` and ``clean_remapped``.

PARSED_CTE = """
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
              THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END AS sale_date
  FROM sales_daily)"""

OUTLIER_KEPT_CTE = """
outlier_kept AS (
  SELECT * FROM sales_daily WHERE item_cnt_day <= 1000 AND item_price < 50000)"""


def _modes_cte(source: str, name: str) -> str:
    return f"""
{name}_counts AS (
  SELECT item_id, date_block_num, item_price, count(*) AS n
  FROM {source} WHERE item_price >= 0 GROUP BY item_id, date_block_num, item_price),
{name} AS (
  SELECT item_id, date_block_num, item_price AS price_mode, n AS mode_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, date_block_num
                                 ORDER BY n DESC, item_price ASC) AS rn
    FROM {name}_counts) WHERE rn = 1)"""


CLEAN_CTES = PARSED_CTE + """,
kept AS (
  SELECT * FROM parsed
  WHERE sale_date IS NOT NULL AND item_cnt_day <= 1000 AND item_price < 50000),""" + \
    _modes_cte("kept", "kept_modes") + """,
clean_rows AS (
  SELECT k.sale_date, k.date_block_num, k.shop_id, k.item_id,
         CASE WHEN k.item_price < 0 THEN m.price_mode ELSE k.item_price END AS item_price,
         k.item_cnt_day, k.received_at
  FROM kept k LEFT JOIN kept_modes m
    ON k.item_id = m.item_id AND k.date_block_num = m.date_block_num),
clean_remapped AS (
  SELECT sale_date, date_block_num,
         CASE shop_id WHEN 57 THEN 0 WHEN 58 THEN 1 WHEN 11 THEN 10 WHEN 40 THEN 39
                      ELSE shop_id END AS shop_id,
         item_id, item_price, item_cnt_day, received_at
  FROM clean_rows)"""

INGEST_SALES_SQL = "WITH " + PARSED_CTE + """
SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at
FROM parsed WHERE sale_date IS NOT NULL"""

CLEAN_SALES_SQL = "WITH " + CLEAN_CTES + """
SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at
FROM clean_rows"""

FILTER_OUTLIERS_SQL = "WITH " + OUTLIER_KEPT_CTE + """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, received_at
FROM outlier_kept"""

PRICE_MODE_SQL = "WITH " + OUTLIER_KEPT_CTE + "," + _modes_cte("outlier_kept", "modes") + """
SELECT item_id, date_block_num, price_mode, CAST(mode_rows AS BIGINT) AS mode_rows FROM modes"""

IMPUTE_PRICE_MODE_SQL = "WITH " + OUTLIER_KEPT_CTE + "," + _modes_cte("outlier_kept", "modes") + """
SELECT k.date, k.date_block_num, k.shop_id, k.item_id,
       CASE WHEN k.item_price < 0 THEN m.price_mode ELSE k.item_price END AS item_price,
       k.item_cnt_day, k.received_at
FROM outlier_kept k LEFT JOIN modes m
  ON k.item_id = m.item_id AND k.date_block_num = m.date_block_num"""

REMAP_SHOP_IDS_SQL = """
SELECT date, date_block_num,
       CASE shop_id WHEN 57 THEN 0 WHEN 58 THEN 1 WHEN 11 THEN 10 WHEN 40 THEN 39
                    ELSE shop_id END AS shop_id,
       item_id, item_price, item_cnt_day, received_at
FROM sales_daily"""
