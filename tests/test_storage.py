"""Stored tables: which input they belong to, and where they may lie."""

import os
import pathlib
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from salecast.plans import jobs
from salecast.session import work_root
from salecast.sources import schemas, store, tables
from salecast.sources.tables import RetailTables, read_table
from support import data_dir


def test_input_version_follows_the_files(spark, scratch):
    path = f"{scratch}/t"
    spark.range(5).write.parquet(path)
    first = store.input_version(spark, [path])
    assert store.input_version(spark, [path]) == first
    spark.range(5).write.mode("append").parquet(path)
    second = store.input_version(spark, [path])
    assert second != first
    part = next(f"{path}/{f}" for f in sorted(os.listdir(path)) if f.startswith("part-"))
    os.utime(part, (1, 1))
    assert store.input_version(spark, [path]) != second


def test_only_a_missing_folder_means_nothing_stored(spark, scratch):
    assert store.commits(spark, f"{scratch}/none") == []
    with pytest.raises(AnalysisException):
        os.makedirs(f"{scratch}/empty")
        store.commits(spark, f"{scratch}/empty")


def test_a_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: conf, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(SimpleNamespace(sparkContext=context, conf=conf))


def test_table_paths_with_and_without_suffix(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/a.parquet")
    spark.range(1).write.parquet(f"{scratch}/b")
    for base in (scratch, f"file://{scratch}"):
        assert tables.table_path(spark, base, "a") == f"{base}/a.parquet"
        assert tables.table_path(spark, base, "b") == f"{base}/b"


def test_a_stream_refuses_a_file_that_changed_after_it_was_read(spark, scratch):
    for number in (1, 2):
        spark.range(number).coalesce(1).write.parquet(f"{scratch}/feed/part{number}")
        store.refuse_changed_files(spark, f"{scratch}/seen", f"{scratch}/feed")
    store.refuse_changed_files(spark, f"{scratch}/seen", f"{scratch}/feed")
    [part] = pathlib.Path(scratch, "feed", "part1").glob("part-*")
    part.write_bytes(part.read_bytes() + b" ")
    with pytest.raises(ValueError, match="has changed"):
        store.refuse_changed_files(spark, f"{scratch}/seen", f"{scratch}/feed")


def test_panel_follows_a_category_that_is_renamed(spark, scratch):
    tables = RetailTables(spark, data_dir("sf0.001"))
    for name in schemas.BY_TABLE:
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{scratch}/data/{name}")
    first = jobs.incremental_panel_update(spark, f"{scratch}/data").where("category = 'games'").count()
    renamed = tables.categories.withColumn("en_itc_name", F.lit("Tickets"))
    renamed.write.mode("overwrite").parquet(f"{scratch}/data/categories")
    after = jobs.incremental_panel_update(spark, f"{scratch}/data")
    assert first > 0 and after.where("category = 'games'").count() == 0
