"""One job per published result: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the retail tables (see
:mod:`salecast.sources.tables`).  Each job reads the whole tables and returns
a lazy DataFrame of the result.  Jobs that store tables (ingest, streams,
incremental upkeep, models) write under :func:`salecast.session.work_root`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.operators import (
    cleaning, demand, dimensions, drift, features, forecast, holidays, panel, profiling,
)
from salecast.plans import ensemble, incremental, modeling, rolling, tuning
from salecast.plans.retail import RetailData
from salecast.sources import files, schemas, store
from salecast.sources.tables import RetailTables, read_stream, table_path
from salecast.streaming import ingest as stream_ingest
from salecast.streaming import monthly as stream_monthly


# -- cleaning ---------------------------------------------------------------

def filter_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines without oversized counts or prices (returns kept)."""
    return cleaning.filter_outliers(RetailTables(spark, base_dir).sales)


def price_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modal valid price per item and month over the outlier-filtered lines."""
    return cleaning.price_mode(cleaning.filter_outliers(RetailTables(spark, base_dir).sales))


def impute_price_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier-filtered lines with negative prices replaced by the modal price."""
    return cleaning.impute_price_mode(
        cleaning.filter_outliers(RetailTables(spark, base_dir).sales))


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed, outlier-filtered, price-repaired daily lines, written with their quarantine."""
    data = RetailData(spark, base_dir)
    root = store.attempt_dir(store.job_dir(spark, "clean_sales", base_dir))
    store.write_parquet(data.clean, f"{root}/clean")
    store.write_parquet(data.quarantine, f"{root}/quarantine")
    return spark.read.schema(data.clean.schema).parquet(f"{root}/clean")


def remap_shop_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales lines with alias shop ids merged."""
    return cleaning.remap_shop_ids(RetailTables(spark, base_dir).sales)


# -- dimensions -------------------------------------------------------------

def shop_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shops with canonical column names and their city."""
    return dimensions.shop_city(RetailTables(spark, base_dir).shops)


def item_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with canonical column names."""
    return dimensions.item_dimension(RetailTables(spark, base_dir).items)


def category_keyword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword flags of every category name."""
    return dimensions.category_keyword_flags(RetailTables(spark, base_dir).categories)


def category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven category group flags."""
    return dimensions.category_rollup(RetailTables(spark, base_dir).categories)


def category_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per category."""
    return dimensions.category_label(RetailTables(spark, base_dir).categories)


def category_multilabel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten exploration flags per category."""
    return dimensions.category_multilabel(RetailTables(spark, base_dir).categories)


def category_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One indicator column per category label."""
    return dimensions.category_one_hot(RetailTables(spark, base_dir).categories)


def item_category_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue item with its category id and label."""
    t = RetailTables(spark, base_dir)
    return dimensions.item_category_lookup(t.items, t.categories)


def enrich_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean daily lines with item, category, shop and city attributes."""
    return RetailData(spark, base_dir).enriched


def sorted_shop_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop names in code-point order."""
    return dimensions.sorted_shop_names(RetailTables(spark, base_dir).shops)


def duplicate_shop_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop pairs with near-identical names."""
    return dimensions.duplicate_shop_candidates(RetailTables(spark, base_dir).shops)


# -- monthly panel ----------------------------------------------------------

def active_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active shops and items per month."""
    return panel.active_keys(RetailData(spark, base_dir).monthly)


def monthly_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's active shop x active item grid."""
    return panel.monthly_grid(RetailData(spark, base_dir).monthly)


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly unit totals, mean units and mean price per sold pair-month."""
    return RetailData(spark, base_dir).monthly


def monthly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled, clipped monthly panel with categories."""
    return RetailData(spark, base_dir).panel


def clip_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel sums and means clipped at their 1st and 99th percentiles."""
    data = RetailData(spark, base_dir)
    return panel.clip_quantiles(data.panel_unclipped, data.monthly)


def shop_month_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly daily-line statistics per shop."""
    return RetailData(spark, base_dir).shop_stats


def item_month_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly daily-line statistics per item."""
    return RetailData(spark, base_dir).item_stats


def category_month_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly daily-line statistics per category label."""
    return RetailData(spark, base_dir).category_stats


def panel_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel with shop, item and category statistics attached."""
    return RetailData(spark, base_dir).panel_stats


def panel_size_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows, sold rows and units per month."""
    return panel.panel_size_by_month(RetailData(spark, base_dir).panel)


# -- forecast month and combined frame --------------------------------------

def latest_panel_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair's last panel month with its price columns."""
    return RetailData(spark, base_dir).latest


def forecast_pair_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested forecast pairs with merged shop ids and collapse ranks."""
    return forecast.forecast_pair_keys(RetailTables(spark, base_dir).forecast_pairs)


def carry_forward_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested pairs with the prices of their latest panel row."""
    return RetailData(spark, base_dir).carried


def forecast_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast-month rows in the panel's shape."""
    return RetailData(spark, base_dir).forecast_rows


def combined_monthly_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """History and forecast months with each shop's city."""
    return RetailData(spark, base_dir).combined


def forecast_pair_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested pairs per history class."""
    data = RetailData(spark, base_dir)
    return forecast.forecast_pair_coverage(data.pair_keys, data.monthly)


# -- features ----------------------------------------------------------------

def _keyed(frame: DataFrame, columns) -> DataFrame:
    return frame.select("shop_id", "item_id", "date_block_num", *columns)


def revenues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue proxies of every frame row."""
    return _keyed(RetailData(spark, base_dir).revenue_frame, list(features.REVENUES))


def revenue_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean revenue of each row's pair, shop, item and category."""
    data = RetailData(spark, base_dir)
    means = features.revenue_means(data.revenue_frame, None, data.small_shop_list)
    return _keyed(means, [f"{r}_avg" for r in features.REVENUES])


def revenue_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative deviation of each revenue proxy from its group mean."""
    return _keyed(RetailData(spark, base_dir).revenue_deltas(), features.DELTA_COLUMNS)


def leak_free_revenue_deltas(spark: SparkSession, base_dir: str, fit_before: int = 33) -> DataFrame:
    """Revenue deltas whose means only use months before ``fit_before``."""
    return _keyed(RetailData(spark, base_dir).revenue_deltas(fit_before), features.DELTA_COLUMNS)


def _interval(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    frame = RetailData(spark, base_dir).unit_frame
    return frame.select("shop_id", "item_id", "date_block_num",
                        features.recency_intervals(frame)[name].alias(name))


def pair_first_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months since the pair first appeared in the frame."""
    return _interval(spark, base_dir, "shop_item_first_sale")


def item_first_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months since the item first appeared in the frame."""
    return _interval(spark, base_dir, "item_first_sale")


def pair_last_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months since the pair's latest earlier sale."""
    return _interval(spark, base_dir, "shop_item_last_sale")


def item_last_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months since the item's latest earlier sale in any shop."""
    return _interval(spark, base_dir, "item_last_sale")


def count_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row lags of the pair's clipped monthly unit sum."""
    frame = RetailData(spark, base_dir).unit_frame
    lags = features.row_lags(["item_cnt_M_sum"])
    return frame.select("shop_id", "item_id", "date_block_num",
                        *[e.alias(n) for n, e in lags.items()])


def calendar_count_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar lags of the pair's clipped monthly unit sum."""
    frame = RetailData(spark, base_dir).unit_frame
    lags = features.calendar_lags(["item_cnt_M_sum"])
    return frame.select("shop_id", "item_id", "date_block_num",
                        *[e.alias(n) for n, e in lags.items()])


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar attributes of every month index of the frame."""
    return features.calendar_features(RetailData(spark, base_dir).months)


def feature_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 37-column monthly feature base."""
    return RetailData(spark, base_dir).feature_base


def model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys, 204 model features and the label."""
    return RetailData(spark, base_dir).model_table


# -- holidays ------------------------------------------------------------------

def holiday_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per holiday date and tag."""
    return holidays.holiday_calendar(RetailTables(spark, base_dir).holidays)


def holiday_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct holiday days per month index and tag."""
    return holidays.holiday_features(
        holidays.holiday_calendar(RetailTables(spark, base_dir).holidays))


# -- profiling -----------------------------------------------------------------

def holiday_panel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holiday counts of each row's month, for every row of the monthly frame."""
    data = RetailData(spark, base_dir)
    return holidays.holiday_panel_features(
        data.unit_frame, holidays.holiday_calendar(data.tables.holidays))


def anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the feed problems the cleaning rules address."""
    return profiling.anomaly_counts(RetailTables(spark, base_dir).sales)


def sales_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-month validation report of the sales feed."""
    t = RetailTables(spark, base_dir)
    return profiling.sales_quality_report(t.sales, t.shops, t.items)


def orphan_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines naming unknown shops or items, per unknown id."""
    t = RetailTables(spark, base_dir)
    return profiling.orphan_sales(t.sales, t.shops, t.items)


def duplicate_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical sales lines and their number of copies."""
    return profiling.duplicate_sales_rows(RetailTables(spark, base_dir).sales)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of returns, sales and prices."""
    return profiling.box_stats(RetailTables(spark, base_dir).sales)


def price_histogram(spark: SparkSession, base_dir: str, condition=None) -> DataFrame:
    """Ten-bin histogram of the prices of a slice of lines (default: oversized)."""
    return profiling.price_histogram(RetailTables(spark, base_dir).sales, condition)


def price_history(spark: SparkSession, base_dir: str, item_id: int = 1,
                  month: int = 4) -> DataFrame:
    """Prices one item sold at per day of one month."""
    typed, _ = cleaning.split_by_date(RetailTables(spark, base_dir).sales)
    return profiling.price_history(typed, item_id, month)


def pair_sales_series(spark: SparkSession, base_dir: str, shop_id: int = 31,
                      item_id: int = 1) -> DataFrame:
    """One pair's clipped monthly unit sums."""
    return profiling.pair_sales_series(RetailData(spark, base_dir).clean_remapped, shop_id, item_id)


def shop_revenue_trend(spark: SparkSession, base_dir: str, shops=(2, 10, 25)) -> DataFrame:
    """Monthly shop revenue deltas of chosen shops."""
    data = RetailData(spark, base_dir)
    return profiling.shop_revenue_trend(data.monthly, data.wanted_pairs, data.shop_stats, data.shop_cities,
                                        shops)


def category_revenue_trend(spark: SparkSession, base_dir: str,
                           labels=("movie", "games", "gifts")) -> DataFrame:
    """Monthly category revenue deltas of chosen labels."""
    data = RetailData(spark, base_dir)
    return profiling.category_revenue_trend(data.monthly, data.wanted_pairs, data.category_stats,
                                            data.shop_cities, data.item_labels, labels)


def price_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modal price of each item and month sold, and its change since the last one."""
    return profiling.price_change_events(RetailData(spark, base_dir).clean)


def shop_item_return_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned over sold units per shop, item and month."""
    return profiling.shop_item_return_rates(RetailData(spark, base_dir).clean_remapped)


def basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's ten closest partners per month among items sold in the same shop on the same day."""
    return demand.basket_pairs(RetailData(spark, base_dir).clean_remapped)


def holiday_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold on each holiday per category, beside those of the same weekday in the weeks around."""
    data = RetailData(spark, base_dir)
    return demand.holiday_uplift(data.clean, data.item_labels, data.tables.holidays)


def price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly the units of each category react to price changes."""
    data = RetailData(spark, base_dir)
    return demand.price_elasticity(profiling.price_change_events(data.clean), data.item_labels)


def stockout_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusually long runs of days on which a shop didn't sell an item, and whether others did."""
    return demand.stockout_gaps(RetailData(spark, base_dir).clean_remapped)


def new_item_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of requested items that never sold, from the first months of earlier newcomers."""
    data = RetailData(spark, base_dir)
    return demand.new_item_forecast(data.pair_keys, data.monthly, data.panel, data.item_labels)


def approx_active_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate active shops and items per month."""
    return profiling.approx_active_counts(RetailData(spark, base_dir).clean_remapped)


def approx_item_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily-count percentiles per item and month."""
    return profiling.approx_item_percentiles(RetailData(spark, base_dir).clean)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that arrived after their month ended, per month."""
    return profiling.late_arrivals(RetailTables(spark, base_dir).sales)


def shop_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """First, last and active months per shop id as sent."""
    return profiling.shop_activity(RetailTables(spark, base_dir).sales)


def city_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and shops per city and month."""
    data = RetailData(spark, base_dir)
    return profiling.city_month_sales(data.clean, data.shop_cities)


def sample_panel_rows(spark: SparkSession, base_dir: str, n: int = 10,
                      seed: int = 0) -> DataFrame:
    """A reproducible random sample of n panel rows."""
    return profiling.sample_rows(RetailData(spark, base_dir).panel,
                                 ["shop_id", "item_id", "date_block_num"], n, seed)


# -- stored tables, streams and incremental upkeep ------------------------------

def ingest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales table written with a quarantine of malformed-date rows."""
    root = store.attempt_dir(store.job_dir(spark, "ingest_sales", base_dir))
    typed, quarantine = cleaning.split_by_date(RetailTables(spark, base_dir).sales)
    store.write_parquet(typed, f"{root}/typed")
    store.write_parquet(quarantine, f"{root}/quarantine")
    return spark.read.schema(schemas.TYPED_SALES).parquet(f"{root}/typed")


def csv_import(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load a folder of CSV files into typed tables; one report row per table and column.

    The tables lie in a new folder under :func:`salecast.session.work_root`, which
    ``store.commits`` lists for the CSV folder; any other job can read that folder.
    """
    root = store.job_dir(spark, "csv_import", csv_dir)
    out = store.attempt_dir(root)
    tables = files.import_csv(spark, csv_dir, out)
    store.commit(spark, f"{root}/commits", {"path": out})
    return files.column_report(tables)


def stream_ingest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed table a restartable streaming ingest of the feed writes."""
    root = store.job_dir(spark, "stream_ingest_sales", base_dir)
    store.refuse_changed_files(spark, f"{root}/files", table_path(spark, base_dir, "sales_daily"))
    source = read_stream(spark, base_dir, "sales_daily")
    query = stream_ingest.start_ingest(source, f"{root}/typed", f"{root}/quarantine",
                                       f"{root}/checkpoint")
    query.awaitTermination()
    return stream_ingest.read_typed(spark, f"{root}/typed")


def streaming_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals maintained by a restartable streaming query over the feed."""
    root = store.job_dir(spark, "streaming_monthly_sales", base_dir)
    store.refuse_changed_files(spark, f"{root}/files", table_path(spark, base_dir, "sales_daily"))
    source = read_stream(spark, base_dir, "sales_daily")
    query = stream_monthly.start_monthly(source, f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return stream_monthly.read_result(spark, f"{root}/state")


# Moment up to which the stored panel is first built when none exists yet.
DEFAULT_PANEL_BUILT_THROUGH = "2015-10-01T00:00:00+00:00"


def incremental_panel_update(spark: SparkSession, base_dir: str,
                             built_through: str = DEFAULT_PANEL_BUILT_THROUGH) -> DataFrame:
    """The stored monthly panel after applying lines received after ``built_through``."""
    lists = [table_path(spark, base_dir, name) for name in ("item_catalog", "categories")]
    root = store.job_dir(spark, "incremental_panel_update", base_dir, built_through,
                         store.input_version(spark, lists))
    return incremental.update_panel(spark, RetailTables(spark, base_dir).frames(), root,
                                    built_through)


# -- models ----------------------------------------------------------------------
# All jobs share the models stored for the same input files and settings.

MODEL_TABLE_VERSION = "1"


def _table_version(spark: SparkSession, base_dir: str) -> str:
    """Changes with the stored layout and with any file of the input tables."""
    paths = [table_path(spark, base_dir, name) for name in schemas.BY_TABLE]
    return f"{MODEL_TABLE_VERSION}:{store.input_version(spark, paths)}"


def _stored_once(spark: SparkSession, root: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table stored under ``root``; made and written there if there is none."""
    done = sorted(c["path"] for c in store.commits(spark, f"{root}/commits"))
    if not done:
        path = store.attempt_dir(f"{root}/table")
        store.write_parquet(make(), path)
        store.commit(spark, f"{root}/commits", {"path": path})
        done = [path]
    return spark.read.parquet(done[0])


def stored_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table, written once per input before any training reads it."""
    root = store.job_dir(spark, "model_table", base_dir, _table_version(spark, base_dir))
    return _stored_once(spark, root, lambda: RetailData(spark, base_dir).model_table)


def _model_data(spark: SparkSession, base_dir: str) -> modeling.ModelData:
    root = store.job_dir(spark, "binned_table", base_dir, _table_version(spark, base_dir))
    return modeling.bin_model_table(spark, stored_model_table(spark, base_dir), root)


def _models_root(spark: SparkSession, base_dir: str, settings: modeling.GbtSettings) -> str:
    return store.job_dir(spark, "ensemble", base_dir, _table_version(spark, base_dir), settings)


def expanding_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve nested training sets, cutoffs 22 to 33."""
    return modeling.expanding_splits(RetailData(spark, base_dir).model_table)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train / validation / forecast tag of every model row."""
    return modeling.holdout_split(RetailData(spark, base_dir).model_table)


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer indices of category and city learned from months 0-32."""
    return modeling.encode_features(RetailData(spark, base_dir).model_table)


def train_gbt(spark: SparkSession, base_dir: str, cutoff: int = modeling.VALIDATION_MONTH,
              settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """Fit one model on months before ``cutoff``; one summary row, model stored."""
    data = _model_data(spark, base_dir)
    model = modeling.fitted_models(spark, data, _models_root(spark, base_dir, settings), [cutoff],
                                   settings)[cutoff]
    scored = modeling.predict(data.frame.where(F.col("date_block_num") <= modeling.VALIDATION_MONTH),
                              {cutoff: model})
    row = (cutoff, settings.rounds, settings.learning_rate, settings.depth,
           settings.l2_leaf_reg, model.train_rows,
           modeling.rmse(scored.where(F.col("date_block_num") < cutoff)),
           modeling.rmse(scored.where(F.col("date_block_num") == modeling.VALIDATION_MONTH)))
    return spark.createDataFrame([row], (
        "cutoff int, rounds int, learning_rate double, depth int, l2_leaf_reg double, "
        "train_rows bigint, train_rmse double, validation_rmse double"))


def predict_sales(spark: SparkSession, base_dir: str,
                  settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """Fit on months 0-32 and predict every validation and forecast row."""
    data = _model_data(spark, base_dir)
    models = modeling.fitted_models(spark, data, _models_root(spark, base_dir, settings),
                                    [modeling.VALIDATION_MONTH], settings)
    rows = data.frame.where(F.col("date_block_num") >= modeling.VALIDATION_MONTH)
    return modeling.predict(rows, models).select(*modeling.KEYS, "prediction")


def feature_importance(spark: SparkSession, base_dir: str,
                       settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """Share of each of the 204 features in what the model of months 0-32 explains."""
    data = _model_data(spark, base_dir)
    models = modeling.fitted_models(spark, data, _models_root(spark, base_dir, settings),
                                    [modeling.VALIDATION_MONTH], settings)
    return modeling.feature_importance(spark, data, models[modeling.VALIDATION_MONTH])


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model feature in the forecast month differs from the training months."""
    month = F.col("date_block_num")
    rows = (stored_model_table(spark, base_dir)
            .where((month < modeling.VALIDATION_MONTH) | (month == modeling.FORECAST_MONTH))
            .withColumn("trained", month < modeling.VALIDATION_MONTH))
    numbers = [c for c in features.feature_columns() if c not in modeling.CATEGORICAL]
    return drift.feature_drift(rows, modeling.CATEGORICAL, numbers)


def forecast_error_report(spark: SparkSession, base_dir: str,
                          settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """The model's errors in the validation month by category and city, beside last month's units."""
    month = F.col("date_block_num") == modeling.VALIDATION_MONTH
    rows = (stored_model_table(spark, base_dir).where(month)
            .select(*modeling.KEYS, "category", "city", F.col(features.LABEL).alias("actual"),
                    F.col("item_cnt_M_sum_lag1").alias("previous")))
    predicted = predict_sales(spark, base_dir, settings).where(month)
    return profiling.forecast_errors(rows.join(predicted, modeling.KEYS))


def ensemble_backtest(spark: SparkSession, base_dir: str,
                      settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """One model per cutoff 22-33 with its validation RMSE; forecasts stored."""
    return ensemble.ensemble_backtest(spark, _model_data(spark, base_dir),
                                      _models_root(spark, base_dir, settings), settings)


def rolling_backtest(spark: SparkSession, base_dir: str,
                     settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """Errors of forecasts of the last twelve known months, each from earlier months alone."""
    root = store.job_dir(spark, "rolling_backtest", base_dir, _table_version(spark, base_dir))
    table = _stored_once(spark, f"{root}/features",
                         lambda: rolling.backtest_table(RetailData(spark, base_dir)))
    data = rolling.backtest_data(spark, table, root)
    models = store.job_dir(spark, "rolling_models", base_dir, _table_version(spark, base_dir), settings)
    return rolling.rolling_backtest(spark, table, data, models, settings)


def forecast_submission(spark: SparkSession, base_dir: str,
                        settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """Raw tables to the averaged next-month submission, written as CSV.

    Writes the quarantine of malformed-date lines and the model table, fits (or
    reuses) the twelve cutoff models, records their scores, and writes
    ``ID,item_cnt_month`` with a header.  A rerun after a stop goes on from the
    trees stored so far.
    """
    data = RetailData(spark, base_dir)
    root = _models_root(spark, base_dir, settings)
    run = store.attempt_dir(f"{root}/runs")
    store.write_parquet(data.quarantine, f"{run}/quarantine")
    ensemble.ensemble_backtest(spark, _model_data(spark, base_dir), root, settings)
    sub = ensemble.submission(data.pair_keys, ensemble.averaged_forecast(spark, root))
    ensemble.write_submission(sub, f"{run}/submission")
    return (spark.read.schema(schemas.SUBMISSION).option("header", True)
            .csv(f"{run}/submission"))


def grid_search(spark: SparkSession, base_dir: str, grid: dict = tuning.DEFAULT_GRID) -> DataFrame:
    """Cross-validated grid search; the best setting refitted and held out."""
    root = store.job_dir(spark, "grid_search", base_dir, _table_version(spark, base_dir), grid)
    return tuning.grid_search(spark, _model_data(spark, base_dir), root, grid)


def sampled_search(spark: SparkSession, base_dir: str, trials: int = tuning.TRIALS,
                   rounds_choices=tuning.SAMPLED_ROUNDS) -> DataFrame:
    """Seeded sampled search over boosted-tree settings."""
    root = store.job_dir(spark, "sampled_search", base_dir, _table_version(spark, base_dir),
                         rounds_choices)
    return tuning.sampled_search(spark, _model_data(spark, base_dir), root, trials, rounds_choices)


def pair_forecast_spread(spark: SparkSession, base_dir: str,
                         settings: modeling.GbtSettings = modeling.GbtSettings()) -> DataFrame:
    """Spread of the twelve cutoff forecasts behind each requested ID's value."""
    root = _models_root(spark, base_dir, settings)
    ensemble.ensemble_backtest(spark, _model_data(spark, base_dir), root, settings)
    return ensemble.forecast_spread(spark, root, RetailData(spark, base_dir).pair_keys)
