"""Declared schemas of the input tables.

Every reader passes one of these to Spark instead of inferring types, so a feed
that drifts in type fails at the scan rather than deep inside a job.
"""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# Daily point-of-sale lines; ``date`` is day.month.year text as sent.
SALES = StructType([
    StructField("date", StringType()),
    StructField("date_block_num", IntegerType()),
    StructField("shop_id", LongType()),
    StructField("item_id", LongType()),
    StructField("item_price", DoubleType()),
    StructField("item_cnt_day", DoubleType()),
    StructField("received_at", TimestampType()),
])

# Sales lines after date parsing: ``sale_date`` replaces the date text.
TYPED_SALES = StructType([
    StructField("sale_date", DateType()),
    *[f for f in SALES.fields if f.name != "date"],
])

SHOPS = StructType([
    StructField("sname", StringType()),
    StructField("sid", LongType()),
    StructField("en_sname", StringType()),
])

CATEGORIES = StructType([
    StructField("itc_name", StringType()),
    StructField("itc_id", LongType()),
    StructField("en_itc_name", StringType()),
])

ITEMS = StructType([
    StructField("it_name", StringType()),
    StructField("it_id", LongType()),
    StructField("itc_id", LongType()),
    StructField("en_it_name", StringType()),
])

FORECAST_PAIRS = StructType([
    StructField("ID", LongType()),
    StructField("shop_id", LongType()),
    StructField("item_id", LongType()),
])

HOLIDAYS = StructType([
    StructField("_idx", LongType()),
    StructField("date", DateType()),
    StructField("h_name", StringType()),
    StructField("h_type", StringType()),
])

SUBMISSION = StructType([
    StructField("ID", LongType()),
    StructField("item_cnt_month", DoubleType()),
])

# Table name -> schema, for readers that take a folder of tables.
BY_TABLE = {
    "sales_daily": SALES,
    "shops": SHOPS,
    "categories": CATEGORIES,
    "item_catalog": ITEMS,
    "forecast_pairs": FORECAST_PAIRS,
    "holidays": HOLIDAYS,
}
