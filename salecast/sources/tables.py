"""Readers for the retail tables stored as Parquet, one file or folder each.

``RetailTables`` reads a folder that holds ``sales_daily``, ``shops``,
``categories``, ``item_catalog``, ``forecast_pairs`` and ``holidays`` under
their declared schemas.  Scans are lazy, so column pruning and filter pushdown
reach the Parquet reader for whatever each job selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salecast.sources import schemas


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, place):
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    place = _hadoop_path(spark, path)
    return _file_system(spark, place).exists(place)


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: ``name.parquet``, or else ``name``."""
    candidate = f"{base_dir.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else candidate.removesuffix(".parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one retail table with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(spark, base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, with its declared schema.

    A table stored as one file is read through its folder with a file-name
    filter; a table stored as a folder is read as files land in it.
    """
    reader = spark.readStream.schema(schemas.BY_TABLE[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, base_dir, name)
    place = _hadoop_path(spark, path)
    if _file_system(spark, place).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(str(place.getParent()))
    return reader.parquet(path)


@dataclass(frozen=True)
class FrameTables:
    """The six input tables as given DataFrames (for derived or filtered inputs)."""

    sales: DataFrame
    shops: DataFrame
    categories: DataFrame
    items: DataFrame
    forecast_pairs: DataFrame
    holidays: DataFrame

    def with_sales(self, sales: DataFrame) -> "FrameTables":
        return FrameTables(sales, self.shops, self.categories, self.items,
                           self.forecast_pairs, self.holidays)


@dataclass(frozen=True)
class RetailTables:
    """The six input tables of one data set, read lazily from a folder."""

    spark: SparkSession
    base_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def sales(self) -> DataFrame:
        return self._read("sales_daily")

    @property
    def shops(self) -> DataFrame:
        return self._read("shops")

    @property
    def categories(self) -> DataFrame:
        return self._read("categories")

    @property
    def items(self) -> DataFrame:
        return self._read("item_catalog")

    @property
    def forecast_pairs(self) -> DataFrame:
        return self._read("forecast_pairs")

    @property
    def holidays(self) -> DataFrame:
        return self._read("holidays")

    def frames(self) -> FrameTables:
        return FrameTables(self.sales, self.shops, self.categories, self.items,
                           self.forecast_pairs, self.holidays)
