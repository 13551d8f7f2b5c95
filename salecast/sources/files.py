"""File sources and sinks besides Parquet: CSV feeds, indexed CSV lists, submission CSV.

CSV files are UTF-8 with a header line and commas.  A null is an empty field and an empty
text is ``""``; texts keep their spaces, quotes and line breaks.  A quoted text may hold
line breaks, so a file is read by one task: a large feed should come as many files.
Values are typed by a declared schema, never by inference, and a value that doesn't fit
its type stops the read instead of turning into null.

A CSV whose first column is an unnamed row index (``,date,h_name,h_type``) is read with
that column named first in its schema and optionally dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salecast.sources import schemas, store

# Timestamps in CSV keep microseconds and the UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for null inside the parser, so that an empty text stays one; no UTF-8 text holds it.
NO_VALUE = "\ufffe<null>\uffff"
# Tables whose CSV file starts with a column of row numbers.
NUMBERED_TABLES = ("holidays", "item_catalog")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files with a header row, typed by ``schema`` (fields may be quoted)."""
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("lineSep", "\n")
            .option("nullValue", NO_VALUE).option("emptyValue", "").option("mode", "FAILFAST")
            .option("maxCharsPerColumn", -1).option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily sales lines from CSV in the sales schema."""
    return read_csv(spark, path, schemas.SALES)


def read_forecast_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Requested ``(ID, shop_id, item_id)`` pairs from CSV."""
    return read_csv(spark, path, schemas.FORECAST_PAIRS)


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType,
                     drop_index: bool = True) -> DataFrame:
    """CSV whose first, unnamed column is a row index; ``schema`` names it first."""
    df = read_csv(spark, path, schema)
    return df.drop(schema.fields[0].name) if drop_index else df


def read_holidays_csv(spark: SparkSession, path: str, drop_index: bool = False) -> DataFrame:
    """The holiday list from its CSV form (``_idx, date, h_name, h_type``)."""
    return read_indexed_csv(spark, path, schemas.HOLIDAYS, drop_index)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write new CSV files with a header and no index column; one file only when asked.

    An existing ``path`` is an error, never replaced.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def import_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Load the CSV files of all tables into typed Parquet tables under ``out_dir``.

    ``csv_dir`` holds a file or folder ``<table>.csv`` per table; every job can then read
    ``out_dir``.  Row numbers are dropped, and nothing else.
    """
    tables = {}
    for name, schema in schemas.BY_TABLE.items():
        given = [f for f in schema if f.name != "_idx"]
        if name in NUMBERED_TABLES:
            numbered = StructType([StructField("_row", LongType()), *given])
            rows = read_indexed_csv(spark, f"{csv_dir}/{name}.csv", numbered)
        else:
            rows = read_csv(spark, f"{csv_dir}/{name}.csv", StructType(given))
        store.write_parquet(rows, f"{out_dir}/{name}")
        tables[name] = spark.read.schema(StructType(given)).parquet(f"{out_dir}/{name}")
    return tables


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values and characters of every column of every table.

    Each column is counted on its own, so a task holds single values, never rows of all columns.
    """
    def of_column(name: str, table: DataFrame, field: StructField) -> DataFrame:
        value, n = F.col("value"), F.col("n")
        counts = table.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))

        def total(amount: Column) -> Column:
            return F.coalesce(F.sum(amount), F.lit(0))

        characters = total(F.char_length(value) * n) if field.dataType == StringType() else F.lit(None)
        return counts.agg(total(n).alias("rows"), total(F.when(value.isNull(), n)).alias("nulls"),
                          F.count(value).alias("distinct_values"), characters.cast("long").alias("characters")).select(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
            "rows", "nulls", "distinct_values", "characters")

    return reduce(DataFrame.unionByName, [of_column(name, table, field)
                                          for name, table in tables.items() for field in table.schema])
