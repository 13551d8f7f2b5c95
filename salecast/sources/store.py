"""Stored tables: where a job keeps what it writes, and how it writes it.

Paths live under :func:`salecast.session.work_root`, one folder per job and
input.  Nothing stored is ever overwritten or deleted: every write goes to a
new attempt folder, and a small commit marker, written after the data, says
which attempts are complete.  Readers only read committed attempts, so an
attempt cut short by a failure is simply never read, and a rerun finds the
committed output of earlier runs and reuses it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast import __version__
from salecast.session import work_root


def job_dir(spark: SparkSession, job: str, *keys) -> str:
    """Folder of one job's stored output for the given input keys.

    The package version is part of the key, so output stored by another
    version of the code is never read back.
    """
    parts = [__version__, *[str(k) for k in keys]]
    digest = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/salecast/{job}/{digest}"


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """Changes when any file under ``paths`` is added, removed or rewritten.

    Reads the files' paths, lengths and modification times, not their contents.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    count, total = files.agg(F.count("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def refuse_changed_files(spark: SparkSession, folder: str, path: str) -> None:
    """Record the files under ``path`` in ``folder``; an error if a recorded one has changed.

    A stream reads each file once, so its output would silently keep the old content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length", F.unix_micros("modificationTime").alias("modified")))
    try:
        known = spark.read.schema(files.schema).option("recursiveFileLookup", True).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], files.schema)
    newer = files.join(known, files.columns, "left_anti")
    changed = newer.join(known, "path", "left_semi").select("path").first()
    if changed:
        raise ValueError(f"{changed.path} has changed since the stream read it; start a new folder")
    write_parquet(newer, attempt_dir(folder, "files"))


def attempt_dir(base: str, label: str = "run") -> str:
    """A new, unique folder under ``base`` for one write attempt."""
    return f"{base}/{label}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table; fails rather than replace an existing path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def commit(spark: SparkSession, folder: str, values: dict) -> None:
    """Record one commit marker (a one-row JSON table) in its own new folder."""
    commit_all(spark, folder, [values])


def commit_all(spark: SparkSession, folder: str, rows: list[dict]) -> None:
    """Record several commit markers at once."""
    (spark.createDataFrame(rows).coalesce(1).write.mode("errorifexists")
     .json(attempt_dir(folder, "commit")))


def commits(spark: SparkSession, folder: str) -> list[dict]:
    """All commit markers recorded under ``folder`` (few rows: one per write)."""
    try:
        rows = spark.read.option("recursiveFileLookup", True).json(folder).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in rows]
