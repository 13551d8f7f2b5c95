"""The retail forecasting data flow, wired once per data set.

:class:`RetailData` composes the operators from raw tables to the model table.
Every stage is a lazily built DataFrame, created on first use and shared by the
later stages, so one job asks for exactly the stages it needs and Spark plans
them as one query.  The pair-month sums are persisted because three branches
(active keys, grid and panel join) read them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.functions import sizing
from salecast.operators import cleaning, dimensions, features, forecast, panel
from salecast.session import CO_PARTITION_CONF
from salecast.sources.tables import FrameTables, RetailTables


class RetailData:
    """Stages of the monthly forecasting flow over one folder of tables."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 tables: FrameTables | None = None):
        self.spark = spark
        spark.conf.set(CO_PARTITION_CONF, "false")  # also in sessions that callers bring
        self.base_dir = base_dir
        self.tables = tables if tables is not None else RetailTables(spark, base_dir).frames()

    # -- cleaning ---------------------------------------------------------
    @cached_property
    def _clean_split(self) -> tuple[DataFrame, DataFrame]:
        return cleaning.clean_sales(self.tables.sales)

    @property
    def clean(self) -> DataFrame:
        """Clean daily lines, shop ids as sent."""
        return self._clean_split[0]

    @property
    def quarantine(self) -> DataFrame:
        """Raw lines whose date text is malformed."""
        return self._clean_split[1]

    @cached_property
    def clean_remapped(self) -> DataFrame:
        """Clean daily lines with alias shop ids merged."""
        return cleaning.remap_shop_ids(self.clean)

    # -- dimensions -------------------------------------------------------
    @cached_property
    def item_labels(self) -> DataFrame:
        return dimensions.item_category_lookup(self.tables.items, self.tables.categories)

    @cached_property
    def shop_cities(self) -> DataFrame:
        return dimensions.shop_city(self.tables.shops)

    @cached_property
    def enriched(self) -> DataFrame:
        return dimensions.enrich_sales(self.clean, self.tables.items, self.tables.shops,
                                       self.tables.categories)

    # -- monthly panel ----------------------------------------------------
    @cached_property
    def line_histogram(self) -> DataFrame:
        """Clean remapped lines collapsed to pair-month count buckets (persisted).

        The single pass over the fact table that the monthly sums and the three
        group statistics all derive from.
        """
        tasks = panel.line_tasks(self.tables.sales)
        return panel.line_histogram(self.clean_remapped, tasks).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def monthly(self) -> DataFrame:
        """Pair-month sums of the clean remapped lines (persisted)."""
        return (panel.monthly_sales_from_histogram(self.line_histogram)
                .persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def panel_tasks(self) -> int:
        """Partitions of the panel and of all that is joined to it."""
        return panel.panel_tasks(self.monthly)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.monthly_panel(self.monthly, self.item_labels, tasks=self.panel_tasks)

    @cached_property
    def panel_unclipped(self) -> DataFrame:
        return panel.zero_filled_panel(self.monthly, self.panel_tasks)

    @cached_property
    def shop_stats(self) -> DataFrame:
        return panel.group_month_stats_from_histogram(self.line_histogram, "shop_id")

    @cached_property
    def item_stats(self) -> DataFrame:
        return panel.group_month_stats_from_histogram(self.line_histogram, "item_id")

    @cached_property
    def category_stats(self) -> DataFrame:
        labelled = (self.line_histogram
                    .join(self.item_labels.select("item_id", "category"), "item_id", "left")
                    .where("category IS NOT NULL"))
        return panel.group_month_stats_from_histogram(labelled, "category")

    @cached_property
    def panel_stats(self) -> DataFrame:
        """The panel with group statistics.

        Not persisted: it is built from small tables where it is read, which
        moves and stores far less than its rows would take.
        """
        return self._with_stats(self.panel)

    def _with_stats(self, rows: DataFrame) -> DataFrame:
        return panel.panel_group_stats(rows, self.shop_stats, self.item_stats,
                                       self.category_stats, self.small_shop_list, self.panel_tasks)

    # -- forecast month and combined frame --------------------------------
    @cached_property
    def pair_keys(self) -> DataFrame:
        return forecast.forecast_pair_keys(self.tables.forecast_pairs)

    @cached_property
    def latest(self) -> DataFrame:
        return forecast.latest_panel_row(self.panel_stats)

    @cached_property
    def carried(self) -> DataFrame:
        """Requested pairs with their latest prices (persisted: one narrow row per pair).

        Only the panel rows that hold these prices are built.
        """
        last = panel.latest_keys(self.monthly, self.wanted_pairs, self.small_shop_list)
        asked = self._with_stats(panel.monthly_panel(
            self.monthly, self.item_labels, tasks=self.panel_tasks, keys=last))
        return (forecast.carry_forward_prices(self.pair_keys, forecast.latest_panel_row(asked))
                .persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def forecast_rows(self) -> DataFrame:
        return forecast.forecast_frame(self.carried, self.item_labels)

    @cached_property
    def combined(self) -> DataFrame:
        """History months and the forecast month with each shop's city."""
        return forecast.combined_monthly_frame(
            self.panel_stats, panel.by_item(self.forecast_rows, self.panel_tasks), self.shop_cities)

    @cached_property
    def wanted_pairs(self) -> DataFrame:
        """The distinct pairs to forecast, alias shops merged."""
        return self.pair_keys.where("pair_rank = 1").select("shop_id", "item_id")

    @cached_property
    def unit_frame(self) -> DataFrame:
        """Keys and units of the combined frame, without statistics or prices, by item_id."""
        ahead = panel.by_item(self.wanted_pairs, self.panel_tasks).select(
            "shop_id", "item_id", F.lit(forecast.FORECAST_MONTH).cast("int").alias("date_block_num"),
            F.lit(0.0).alias("item_cnt_M_sum"))
        rows = self.panel.select(*ahead.columns).union(ahead)
        return rows.join(self.shop_cities.select("shop_id"), "shop_id", "left_semi").select(*ahead.columns)

    @cached_property
    def months(self) -> DataFrame:
        """Distinct month indexes of the combined frame, without building it.

        A history month is there if any of its shops is in the shop list, the
        forecast month if any requested shop is.
        """
        known = self.shop_cities.select("shop_id")
        history = self.monthly.select("date_block_num", "shop_id").distinct()
        wanted = self.pair_keys.select(
            F.lit(forecast.FORECAST_MONTH).cast("int").alias("date_block_num"), "shop_id").distinct()
        return history.union(wanted).join(known, "shop_id", "left_semi").select("date_block_num").distinct()

    # -- features ---------------------------------------------------------
    @cached_property
    def framed(self) -> DataFrame:
        """The combined frame, whose two parts are both hash-partitioned on item_id.

        Every pair and item window of the features runs where the rows are built.
        """
        return self.combined

    @cached_property
    def revenue_frame(self) -> DataFrame:
        return features.revenues(self.framed)

    @cached_property
    def small_shop_list(self) -> bool:
        """Whether the shop list (which bounds every per-shop table) fits a broadcast."""
        return sizing.fits_broadcast(self.tables.shops)

    def revenue_deltas(self, fit_before: int | None = None) -> DataFrame:
        return features.revenue_deltas(
            features.revenue_means(self.revenue_frame, fit_before, self.small_shop_list))

    @cached_property
    def feature_base(self) -> DataFrame:
        return features.feature_base(self.framed, partitioned=True,
                                     broadcast_shop_means=self.small_shop_list)

    @cached_property
    def model_table(self) -> DataFrame:
        return features.model_table(self.feature_base)
