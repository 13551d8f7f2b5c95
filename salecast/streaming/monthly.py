"""Monthly sales totals kept up to date from the sales stream.

A line's monthly total depends on every line of its item and month (the modal
price that repairs negative prices is per item and month), so a micro-batch
cannot simply be added to running sums.  Instead each batch:

1. stores its raw lines, partitioned by month, and its malformed-date lines in
   new attempt folders;
2. recomputes the monthly totals of exactly the months the batch touched, from
   all committed lines of those months (partition pruning reads only them),
   into another new folder;
3. commits a marker naming the batch id, its folders and the months it
   recomputed.

The result of a month is the version written by the latest committed batch
that touched it; other months keep their versions.  A late line of any delay
therefore updates its own month; a restarted query replays the unfinished
batch, and since readers take one committed attempt per batch id, no line is
counted twice.  Nothing stored is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salecast.operators import cleaning, panel
from salecast.sources import store

RESULT_COLUMNS = ["shop_id", "item_id", "date_block_num", "item_cnt_M_sum", "item_cnt_M_avg",
                  "item_price_M_avg", "lines"]


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Batch monthly totals of raw lines: clean, merge shop ids, aggregate."""
    clean, _ = cleaning.clean_sales(lines)
    return panel.monthly_sales(cleaning.remap_shop_ids(clean))


def _committed(spark: SparkSession, root: str) -> dict[int, dict]:
    """One committed attempt per batch id."""
    chosen: dict[int, dict] = {}
    for c in store.commits(spark, f"{root}/commits"):
        b = int(c["batch_id"])
        if b not in chosen or c["lines"] < chosen[b]["lines"]:
            chosen[b] = c
    return chosen


def start_monthly(source: DataFrame, root: str, checkpoint_path: str,
                  available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start the query that keeps the monthly totals under ``root`` current."""
    spark = source.sparkSession
    columns = source.columns

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _, quarantine = cleaning.split_by_date(batch)
        bad_dir = store.attempt_dir(f"{root}/quarantine", f"b{batch_id}")
        lines_dir = store.attempt_dir(f"{root}/lines", f"b{batch_id}")
        store.write_parquet(quarantine, bad_dir)
        # One value per calendar month present in the batch.
        months = sorted(r[0] for r in batch.select("date_block_num").distinct().collect()
                        if r[0] is not None)
        for m in months:
            store.write_parquet(batch.where(F.col("date_block_num") == m), f"{lines_dir}/m{m}")
        batch.unpersist()
        result_dir = store.attempt_dir(f"{root}/monthly", f"b{batch_id}")
        if months:
            wanted = set(months)
            paths = [f"{lines_dir}/m{m}" for m in months]
            for b, c in _committed(spark, root).items():
                if b != batch_id:
                    paths += [f"{c['lines']}/m{m}" for m in _months(c) if m in wanted]
            stored = spark.read.schema(source.schema).parquet(*paths).select(*columns)
            store.write_parquet(monthly_totals(stored), result_dir,
                                partition_by=["date_block_num"])
        store.commit(spark, f"{root}/commits",
                     {"batch_id": batch_id, "lines": lines_dir, "quarantine": bad_dir,
                      "monthly": result_dir, "months": ",".join(str(m) for m in months)})

    writer = (source.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _months(commit_row: dict) -> list[int]:
    return [int(x) for x in str(commit_row["months"]).split(",") if x != ""]


def read_result(spark: SparkSession, root: str) -> DataFrame:
    """The monthly totals: each month from the latest committed batch touching it."""
    latest: dict[int, tuple[int, str]] = {}
    for b, c in _committed(spark, root).items():
        for m in _months(c):
            if m not in latest or b > latest[m][0]:
                latest[m] = (b, c["monthly"])
    frames = [spark.read.option("basePath", path).parquet(f"{path}/date_block_num={m}")
              for m, (_, path) in sorted(latest.items())]
    if not frames:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(RESULT_COLUMNS, (
                "bigint", "bigint", "int", "double", "double", "double", "bigint"))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("shop_id", "item_id", F.col("date_block_num").cast("int"),
                      *RESULT_COLUMNS[3:])
