"""Rows of the forecast month and the combined history + forecast frame.

The forecast month gets one row per requested shop-item pair, shaped like a
panel row: the item's category, prices carried from the pair's latest panel
row and zero counts.  Stacked under the history it forms the monthly frame
that every feature is computed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salecast.functions import shops
from salecast.operators.dimensions import SHOP_CITY_CTE
from salecast.operators.panel import GROUP_KEYS, KEYS, PANEL_STATS_CTES, stat_columns

# Month index of the forecast month (November 2015 when month 0 is January 2013).
FORECAST_MONTH = 34
PRICE_COLUMNS = ["item_price_M_avg", "shop_id_item_price_M_avg",
                 "item_id_item_price_M_avg", "category_item_price_M_avg"]
COUNT_COLUMNS = ["item_cnt_M_sum", "item_cnt_M_avg"] + [
    c for key in GROUP_KEYS for c in stat_columns(key) if "_item_cnt_M_" in c]
# The 24 monthly measures of a panel row, in frame order.
MEASURE_COLUMNS = ["item_cnt_M_sum", "item_cnt_M_avg", "item_price_M_avg"] + [
    c for key in GROUP_KEYS for c in stat_columns(key)]
COVERAGE_CLASSES = ("pair_seen", "item_seen", "new_item")


def latest_panel_row(panel_stats: DataFrame) -> DataFrame:
    """Each pair's last panel month and that row's four price columns."""
    last = F.max_by(F.struct(*PRICE_COLUMNS), F.col("date_block_num"))
    return (panel_stats.groupBy("shop_id", "item_id")
            .agg(F.max("date_block_num").alias("date_block_num"), last.alias("_p"))
            .select("shop_id", "item_id", "date_block_num",
                    *[F.col(f"_p.{c}").alias(c) for c in PRICE_COLUMNS]))


def forecast_pair_keys(pairs: DataFrame) -> DataFrame:
    """Requested pairs with merged shop ids; ``pair_rank`` 1 is the kept request."""
    keyed = pairs.select("ID", F.col("shop_id").alias("source_shop_id"),
                         shops.remap_shop_id(F.col("shop_id")).alias("shop_id"), "item_id")
    rank = F.row_number().over(Window.partitionBy("shop_id", "item_id").orderBy("ID"))
    return keyed.withColumn("pair_rank", rank.cast("int"))


def carry_forward_prices(pair_keys: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct requested pairs with their latest panel prices, 0 if never seen."""
    wanted = pair_keys.where(F.col("pair_rank") == 1).select("shop_id", "item_id")
    return (wanted.join(latest.select("shop_id", "item_id", *PRICE_COLUMNS),
                        ["shop_id", "item_id"], "left")
            .select("shop_id", "item_id",
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PRICE_COLUMNS]))


def forecast_frame(carried: DataFrame, item_labels: DataFrame,
                   month: int = FORECAST_MONTH) -> DataFrame:
    """Forecast-month rows in the panel's shape: carried prices, zero counts."""
    labels = item_labels.select("item_id", "category_id", "category")
    return (carried.join(labels, "item_id", "left")
            .select("shop_id", "item_id", F.lit(month).cast("int").alias("date_block_num"),
                    "category_id",
                    F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
                    *PRICE_COLUMNS,
                    *[F.lit(0.0).alias(c) for c in COUNT_COLUMNS]))


def combined_monthly_frame(panel_stats: DataFrame, forecast_rows: DataFrame,
                           shop_cities: DataFrame) -> DataFrame:
    """History and forecast month stacked by name, with each shop's city.

    Rows of shops missing from the shop list are dropped (inner join).
    """
    stacked = panel_stats.unionByName(forecast_rows.select(*panel_stats.columns))
    return (stacked.drop("category_id")
            .join(shop_cities.select("shop_id", "city"), "shop_id", "inner")
            .select(*KEYS, "category", "city", *MEASURE_COLUMNS))


def forecast_pair_coverage(pair_keys: DataFrame, clean_remapped: DataFrame) -> DataFrame:
    """Requested pairs per history class: pair sold, item sold elsewhere, new item.

    ``clean_remapped`` is any table of the clean, alias-merged lines or their
    pair-month sums (only its shop and item ids are read).
    """
    wanted = pair_keys.where(F.col("pair_rank") == 1).select("shop_id", "item_id")
    seen_pairs = (clean_remapped.select("shop_id", "item_id").distinct()
                  .withColumn("_pair", F.lit(True)))
    seen_items = clean_remapped.select("item_id").distinct().withColumn("_item", F.lit(True))
    classified = (wanted.join(seen_pairs, ["shop_id", "item_id"], "left")
                  .join(seen_items, "item_id", "left")
                  .select(F.when(F.col("_pair"), F.lit(COVERAGE_CLASSES[0]))
                          .when(F.col("_item"), F.lit(COVERAGE_CLASSES[1]))
                          .otherwise(F.lit(COVERAGE_CLASSES[2])).alias("coverage")))
    counts = classified.groupBy("coverage").agg(F.count(F.lit(1)).alias("pairs"))
    classes = pair_keys.sparkSession.createDataFrame(
        [(c,) for c in COVERAGE_CLASSES], "coverage string")
    return (classes.join(counts, "coverage", "left")
            .select("coverage", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  ``COMBINED_CTES`` defines pair_keys, latest, carried,
# forecast_rows and combined on top of the panel statistics CTEs.

def _combined_ctes() -> str:
    price_sel = ", ".join(f"coalesce(l.{c}, 0) AS {c}" for c in PRICE_COLUMNS)
    zero_counts = ", ".join(f"CAST(0 AS DOUBLE) AS {c}" for c in COUNT_COLUMNS)
    measures = ", ".join(MEASURE_COLUMNS)
    return PANEL_STATS_CTES + "," + SHOP_CITY_CTE + f""",
pair_keys AS (
  SELECT ID, shop_id AS source_shop_id,
         CASE shop_id WHEN 57 THEN 0 WHEN 58 THEN 1 WHEN 11 THEN 10 WHEN 40 THEN 39
                      ELSE shop_id END AS shop_id,
         item_id FROM forecast_pairs),
pair_keys_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_id, item_id ORDER BY ID) AS INTEGER)
            AS pair_rank FROM pair_keys),
latest AS (
  SELECT shop_id, item_id, date_block_num, {", ".join(PRICE_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, item_id
                                 ORDER BY date_block_num DESC) AS rn
    FROM panel_stats) WHERE rn = 1),
carried AS (
  SELECT p.shop_id, p.item_id, {price_sel}
  FROM (SELECT shop_id, item_id FROM pair_keys_ranked WHERE pair_rank = 1) p
  LEFT JOIN latest l ON p.shop_id = l.shop_id AND p.item_id = l.item_id),
forecast_rows AS (
  SELECT c.shop_id, c.item_id, CAST({FORECAST_MONTH} AS INTEGER) AS date_block_num,
         il.category_id, coalesce(il.category, 'unknown') AS category,
         {", ".join("c." + p for p in PRICE_COLUMNS)}, {zero_counts}
  FROM carried c LEFT JOIN item_labels il ON c.item_id = il.item_id),
combined AS (
  SELECT u.shop_id, u.item_id, u.date_block_num, u.category, sc.city, {measures}
  FROM (SELECT shop_id, item_id, date_block_num, category, {measures} FROM panel_stats
        UNION ALL
        SELECT shop_id, item_id, date_block_num, category, {measures} FROM forecast_rows) u
  JOIN shop_cities sc ON u.shop_id = sc.shop_id)"""


COMBINED_CTES = _combined_ctes()

LATEST_PANEL_ROW_SQL = "WITH " + COMBINED_CTES + "\nSELECT * FROM latest"

FORECAST_PAIR_KEYS_SQL = """
WITH pair_keys AS (
  SELECT ID, shop_id AS source_shop_id,
         CASE shop_id WHEN 57 THEN 0 WHEN 58 THEN 1 WHEN 11 THEN 10 WHEN 40 THEN 39
                      ELSE shop_id END AS shop_id,
         item_id FROM forecast_pairs)
SELECT *, CAST(row_number() OVER (PARTITION BY shop_id, item_id ORDER BY ID) AS INTEGER)
          AS pair_rank
FROM pair_keys"""

CARRY_FORWARD_PRICES_SQL = "WITH " + COMBINED_CTES + "\nSELECT * FROM carried"

FORECAST_FRAME_SQL = "WITH " + COMBINED_CTES + "\nSELECT * FROM forecast_rows"

COMBINED_MONTHLY_FRAME_SQL = "WITH " + COMBINED_CTES + "\nSELECT * FROM combined"

FORECAST_PAIR_COVERAGE_SQL = "WITH " + COMBINED_CTES + """,
classified AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM clean_remapped c
                           WHERE c.shop_id = p.shop_id AND c.item_id = p.item_id)
              THEN 'pair_seen'
              WHEN EXISTS (SELECT 1 FROM clean_remapped c WHERE c.item_id = p.item_id)
              THEN 'item_seen' ELSE 'new_item' END AS coverage
  FROM pair_keys_ranked p WHERE pair_rank = 1)
SELECT k.coverage, CAST(count(c.coverage) AS BIGINT) AS pairs
FROM (VALUES ('pair_seen'), ('item_seen'), ('new_item')) k(coverage)
LEFT JOIN classified c ON c.coverage = k.coverage
GROUP BY k.coverage"""
