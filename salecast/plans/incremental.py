"""Keeping a stored monthly panel up to date with lines that arrive later.

Every panel month depends only on the clean lines of that month (its grid,
sums and modal prices are all per month), so lines that arrive after the panel
was built change exactly the months they name.  :func:`update_panel` finds
those months, rebuilds them from all lines received so far and stores them as
a new version of just those month partitions, committed with a marker that
records the months and how far the feed has been applied.  The stored panel
is, per month, the partition of the latest committed version holding that
month.  A rerun with nothing newer writes nothing; nothing is ever overwritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.plans.retail import RetailData
from salecast.sources import store
from salecast.sources.tables import FrameTables

PANEL_COLUMNS = ["shop_id", "item_id", "date_block_num", "category_id", "category",
                 "item_cnt_M_sum", "item_cnt_M_avg", "item_price_M_avg"]


def as_utc(moment) -> _dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(moment, str):
        moment = _dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def build_panel_months(spark: SparkSession, tables: FrameTables, received_through,
                       months: list[int] | None = None) -> DataFrame:
    """Panel rows from lines received up to a moment, optionally for some months."""
    sales = tables.sales.where(F.col("received_at") <= F.lit(as_utc(received_through)))
    if months is not None:
        sales = sales.where(F.col("date_block_num").isin(months))
    return RetailData(spark, tables=tables.with_sales(sales)).panel.select(*PANEL_COLUMNS)


def _versions(spark: SparkSession, root: str) -> list[dict]:
    return store.commits(spark, f"{root}/commits")


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The stored panel: each month from the latest committed version holding it."""
    latest: dict[int, tuple[int, str]] = {}
    for v in _versions(spark, root):
        for m in (int(x) for x in str(v["months"]).split(",") if x != ""):
            if m not in latest or int(v["version"]) > latest[m][0]:
                latest[m] = (int(v["version"]), v["path"])
    frames = [spark.read.option("basePath", path).parquet(f"{path}/date_block_num={m}")
              for m, (_, path) in sorted(latest.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        *[F.col(c).cast("int") if c == "date_block_num" else F.col(c) for c in PANEL_COLUMNS])


def _store_version(spark: SparkSession, root: str, version: int, panel: DataFrame,
                   applied_through: _dt.datetime) -> None:
    path = store.attempt_dir(f"{root}/panel", f"v{version}")
    store.write_parquet(panel, path, partition_by=["date_block_num"])
    # One value per calendar month present in the version.
    months = sorted(r[0] for r in spark.read.parquet(path).select("date_block_num")
                    .distinct().collect())
    store.commit(spark, f"{root}/commits",
                 {"version": version, "path": path, "months": ",".join(map(str, months)),
                  "applied_through": applied_through.isoformat()})


def update_panel(spark: SparkSession, tables: FrameTables, root: str, built_through) -> DataFrame:
    """Bring the panel stored under ``root`` up to date and return it.

    If nothing is stored yet, the panel is first built from the lines received
    up to ``built_through``.  Then every line received later is applied by
    rebuilding the months it names.
    """
    versions = _versions(spark, root)
    if not versions:
        start = as_utc(built_through)
        _store_version(spark, root, 0, build_panel_months(spark, tables, start), start)
        versions = _versions(spark, root)
    applied = max(as_utc(v["applied_through"]) for v in versions)
    newer = tables.sales.where(F.col("received_at") > F.lit(applied))
    summary = newer.agg(F.max("received_at").alias("last"),
                        F.collect_set("date_block_num").alias("months")).first()
    # ``months`` holds at most one value per calendar month.
    if summary["last"] is not None and summary["months"]:
        through = as_utc(summary["last"])
        rebuilt = build_panel_months(spark, tables, through, sorted(summary["months"]))
        version = max(int(v["version"]) for v in versions) + 1
        _store_version(spark, root, version, rebuilt, through)
    return read_panel(spark, root)
