"""Helpers shared by the corpus operators: table access, checkpoints, words."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.functions.sizing import fits_broadcast
from salecast.session import work_root
from salecast.sources.store import attempt_dir, write_parquet

# Words are runs of anything but ASCII white space (space, \t, \n, \v, \f, \r).
SPACES = r"[\x20\x09-\x0D]+"

# Largest narrow table that is sent to every executor.
MAX_BROADCAST_ROWS = 250_000

# Text handled at once inside a Python task; longer single texts stay whole.
SLICE_BYTES = 8_000_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables, local or remote."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later stages reread the stored rows, so a lost executor costs no more than
    the tasks it ran.  Spark removes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    work_root(df.sparkSession)
    with shuffle_files_freed(df.sparkSession):
        return df.checkpoint(eager=True)


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends here.

    Its result is stored, so nothing reads them again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as a new Parquet table in the shared work folder and read again."""
    path = attempt_dir(f"{work_root(df.sparkSession)}/corpus", name)
    with shuffle_files_freed(df.sparkSession):
        write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is within the bound.

    Beyond it the join shuffles both sides and Spark splits the partitions of hot keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def let(value, body):
    """Column expression ``body(value)`` that evaluates ``value`` once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``max_bytes`` together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of each text: the first word's index per text (and the end), and all words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    if len(words) and not pc.all(filled).as_py():  # white space at either end gives empty words
        owner = np.repeat(np.arange(len(counts)), counts)
        keep = filled.to_numpy(zero_copy_only=False)
        counts = np.bincount(owner[keep], minlength=len(counts))
        words = words.filter(filled)
    return np.concatenate(([0], np.cumsum(counts))), words


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in
                          coded.dictionary.cast(pa.binary()).to_pylist()),
                         np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
