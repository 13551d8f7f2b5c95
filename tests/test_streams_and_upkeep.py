"""Streaming ingest, streaming monthly totals and incremental panel upkeep.

The feed is split into several Parquet files in a scratch folder so the stream
sees it arrive in pieces; a second run over added files stands in for a
restart after a stop.
"""

import datetime as dt

from pyspark.sql import functions as F

from salecast.operators import cleaning, panel
from salecast.plans import incremental
from salecast.plans.retail import RetailData
from salecast.sources import store
from salecast.sources.tables import RetailTables, read_stream
from salecast.streaming import ingest, monthly
from support import data_dir


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _split_feed(spark, base, folder, pieces=3):
    """Write the sales table as ``pieces`` files, newest arrivals in the last one."""
    sales = RetailTables(spark, base).sales
    cuts = sales.select(F.percentile_approx(F.unix_micros("received_at"),
                                            [i / pieces for i in range(1, pieces)])).first()[0]
    bounds = [None, *cuts, None]
    paths = []
    for i in range(pieces):
        part = sales
        if bounds[i] is not None:
            part = part.where(F.unix_micros("received_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros("received_at") <= bounds[i + 1])
        paths.append((part, f"{folder}/feed/part{i}"))
    return sales, paths


def test_stream_ingest_survives_restart_without_duplicates(spark, scratch):
    base = data_dir("sf0.001")
    sales, parts = _split_feed(spark, base, scratch)
    feed = f"{scratch}/feed"
    table, quarantine, ckpt = f"{scratch}/typed", f"{scratch}/quarantine", f"{scratch}/ckpt"
    for i, (part, path) in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(path)
        source = spark.readStream.schema(sales.schema).option("recursiveFileLookup", True) \
            .parquet(feed)
        ingest.start_ingest(source, table, quarantine, ckpt).awaitTermination()
    # A run with no new files changes nothing.
    source = spark.readStream.schema(sales.schema).option("recursiveFileLookup", True).parquet(feed)
    ingest.start_ingest(source, table, quarantine, ckpt).awaitTermination()
    typed, bad = cleaning.split_by_date(sales)
    assert _multiset(ingest.read_typed(spark, table)) == _multiset(typed)
    assert _multiset(ingest.read_quarantine(spark, table)) == _multiset(bad)


def test_streaming_monthly_totals_equal_batch_totals(spark, scratch):
    base = data_dir("sf0.001")
    sales, parts = _split_feed(spark, base, scratch)
    feed = f"{scratch}/feed"
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    for part, path in parts:
        part.coalesce(1).write.mode("overwrite").parquet(path)
        source = spark.readStream.schema(sales.schema).option("recursiveFileLookup", True) \
            .parquet(feed)
        monthly.start_monthly(source, state, ckpt).awaitTermination()
    want = panel.monthly_sales(cleaning.remap_shop_ids(cleaning.clean_sales(sales)[0]))
    got = monthly.read_result(spark, state)
    assert _multiset(got.select(*want.columns)) == _multiset(want)


def test_single_file_table_reads_as_stream(spark):
    stream = read_stream(spark, data_dir("sf0.001"), "sales_daily")
    assert stream.isStreaming and "received_at" in stream.columns


def test_incremental_panel_equals_full_rebuild_and_rerun_is_noop(spark, scratch):
    base = data_dir("sf0.001")
    tables = RetailTables(spark, base).frames()
    moment = dt.datetime(2015, 6, 1, tzinfo=dt.timezone.utc)
    first = incremental.update_panel(spark, tables, f"{scratch}/panel", moment)
    want = RetailData(spark, base).panel
    assert _multiset(first.select(*want.columns)) == _multiset(want)
    versions = store.commits(spark, f"{scratch}/panel/commits")
    assert len(versions) == 2
    again = incremental.update_panel(spark, tables, f"{scratch}/panel", moment)
    assert len(store.commits(spark, f"{scratch}/panel/commits")) == 2
    assert _multiset(again.select(*want.columns)) == _multiset(want)
