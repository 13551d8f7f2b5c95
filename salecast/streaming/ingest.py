"""Streaming ingest of the sales feed into a typed table and a quarantine.

Each micro-batch is split by date validity and written to new attempt folders,
then committed with a marker naming its batch id and folders.  The file source
records which files make up each batch in the checkpoint before the batch
runs, so a restarted query replays exactly the unfinished batch over exactly
the same files; readers take one committed attempt per batch id, so every line
lands once however often the job stops, and nothing is ever overwritten.  Late lines need no special handling because nothing is
windowed: a line is typed whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salecast.operators.cleaning import TYPED_COLUMNS, split_by_date
from salecast.sources import store
from salecast.sources.schemas import SALES, TYPED_SALES


def start_ingest(source: DataFrame, table_path: str, quarantine_path: str,
                 checkpoint_path: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest query: typed rows under ``table_path``, bad dates to quarantine."""
    spark = source.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        typed, quarantine = split_by_date(batch)
        typed_dir = store.attempt_dir(f"{table_path}/data", f"b{batch_id}")
        bad_dir = store.attempt_dir(f"{quarantine_path}/data", f"b{batch_id}")
        store.write_parquet(typed, typed_dir)
        store.write_parquet(quarantine, bad_dir)
        store.commit(spark, f"{table_path}/commits",
                     {"batch_id": batch_id, "typed": typed_dir, "quarantine": bad_dir})
        batch.unpersist()

    writer = (source.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def committed_paths(spark: SparkSession, table_path: str, kind: str) -> list[str]:
    """One committed attempt folder per batch id (``kind``: typed or quarantine)."""
    chosen: dict[int, str] = {}
    for c in store.commits(spark, f"{table_path}/commits"):
        b = int(c["batch_id"])
        chosen[b] = min(chosen.get(b, c[kind]), c[kind])
    return [chosen[b] for b in sorted(chosen)]


def read_typed(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed table written by the ingest query (all committed batches)."""
    paths = committed_paths(spark, table_path, "typed")
    if not paths:
        return spark.createDataFrame([], TYPED_SALES)
    return spark.read.schema(TYPED_SALES).parquet(*paths).select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The quarantined raw rows written by the ingest query."""
    paths = committed_paths(spark, table_path, "quarantine")
    if not paths:
        return spark.createDataFrame([], SALES)
    return spark.read.schema(SALES).parquet(*paths)
