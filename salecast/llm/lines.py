"""Line dedup: remove runs of lines that appeared earlier in the corpus.

Each text is cut into chunks of several lines.  A rolling hash over the hashes
of neighbouring lines decides where a chunk ends, so boundaries depend on the
lines around them alone and a passage is cut alike wherever it stands.  Chunks
that occur again anywhere in the corpus are compared byte for byte, and all but
the first occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salecast.llm.common import broadcast_if_small, checkpointed, read_table

# Lines in the rolling window, smallest chunk, and one in how many windows ends a chunk.
WINDOW_LINES = 2
MIN_LINES = 2
CUT_EVERY = 2


def chunk_ends(lines: list[bytes], window: int = WINDOW_LINES, min_lines: int = MIN_LINES,
               cut_every: int = CUT_EVERY) -> list[int]:
    """Line numbers after which a chunk ends; the last one is ``len(lines)``.

    The window hash is a sum of line hashes, each rotated by its distance from
    the window's end, so moving on by a line costs the same for any window.
    """
    mask = (1 << 64) - 1

    def turn(value: int, by: int) -> int:
        return ((value << by) | (value >> (64 - by))) & mask

    hashes = [xxhash.xxh64_intdigest(line) for line in lines]
    ends, start, rolling = [], 0, 0
    for i, value in enumerate(hashes):
        rolling = turn(rolling, 1) ^ value
        if i >= window:
            rolling ^= turn(hashes[i - window], window % 64)
        if (i + 1 - start >= min_lines and i + 1 >= window
                and (rolling * 0x9E3779B97F4A7C15 & mask) >> 32 < (1 << 32) // cut_every):
            ends.append(i + 1)
            start = i + 1
    if start < len(lines):
        ends.append(len(lines))
    return ends


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of at least two lines of each (id, text): id, first line, hash and text.

    A single line left at the end of a text is compared together with the chunk
    before it, so it is a repeat only where that chunk is one, too.
    """
    schema = pa.schema([("id", pa.int64()), ("line", pa.int32()), ("hash", pa.int64()),
                        ("chunk", pa.binary())])
    for batch in batches:
        rows: list[tuple] = []
        for key, text in zip(batch.column("id").to_pylist(),
                             batch.column("text").cast(pa.binary()).to_pylist()):
            lines, start, before = (text or b"").split(b"\n"), 0, b""
            for end in chunk_ends(lines):
                chunk = b"\n".join(lines[start:end])
                if end - start < 2:
                    chunk = before + b"\n" + chunk if before.strip() else b""
                if chunk.strip():
                    rows.append((key, start, xxhash.xxh64_intdigest(chunk) - (1 << 63), chunk))
                start, before = end, chunk
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in
             zip(zip(*rows) if rows else [[]] * 4, schema)], schema=schema)


@F.arrow_udf(StructType().add("text", "string").add("n_lines", "long").add("n_removed_lines", "long"))
def drop_chunks(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """What is left of each text without the chunks that start at its ``removed`` lines."""
    left = []
    for text, starts in zip(texts.to_pylist(), removed.to_pylist()):
        lines = text.encode().split(b"\n") if text else []
        kept = lines
        if starts:
            gone, kept, start = set(starts), [], 0
            for end in chunk_ends(lines):
                if start not in gone:
                    kept += lines[start:end]
                start = end
            text = b"\n".join(kept).decode()
        left.append((text, len(lines), len(lines) - len(kept)))
    return pa.StructArray.from_arrays(
        [pa.array(column, kind) for column, kind in
         zip(zip(*left) if left else [[]] * 3, (pa.string(), pa.int64(), pa.int64()))],
        names=["text", "n_lines", "n_removed_lines"])


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """(id, removed) for documents of (id, text) that hold chunks seen earlier.

    ``removed`` lists the first lines of those chunks.  "Earlier" means a smaller
    id, or a smaller line in the same text.
    """
    chunks = documents.mapInArrow(cut_texts, "id long, line int, hash long, chunk binary")
    places = checkpointed(chunks.select("id", "line", "hash"))
    first = checkpointed(
        places.groupBy("hash").agg(F.min(F.struct("id", "line")).alias("first"),
                                   F.count(F.lit(1)).alias("places"))
        .filter("places > 1").select("hash", "first"))
    # Equal smallest and largest bytes prove that all chunks of a hash are the same;
    # should two different chunks ever share a hash, both stay.
    same = checkpointed(
        chunks.join(broadcast_if_small(first.select("hash")), "hash", "left_semi")
        .groupBy("hash").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .filter("low = high").select("hash").join(first, "hash"))
    return (places.join(broadcast_if_small(same), "hash")
            .filter(F.struct("id", "line") != F.col("first"))
            .groupBy("id").agg(F.collect_list("line").alias("removed")))


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The documents with repeated chunks cut from their texts, all other columns as they are.

    Adds ``n_lines``, the former number of lines, and ``n_removed_lines``, and
    replaces columns of those names.  One row per input row.  Null texts stay
    null and empty ones empty, both with no lines; a text that only repeats
    an earlier one ends up empty.  Texts of a single line and chunks of white
    space alone are never removed.  Ids must be unique integers.
    """
    removed = checkpointed(repeated_chunks(documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))))
    documents = documents.drop("n_lines", "n_removed_lines")
    # Longer than any given name, so that none can clash.
    spare = "_" * (1 + max(map(len, documents.columns)))
    places = removed.select(F.col("id").alias(id_column), F.col("removed").alias(f"{spare}removed"))
    cut = (documents.join(broadcast_if_small(places), id_column, "left")
           .withColumn(f"{spare}left", drop_chunks(F.col(text_column).cast("string"), F.col(f"{spare}removed"))))
    return cut.select(*[F.col(f"{spare}left.text").alias(c) if c == text_column else F.col(f"`{c}`")
                        for c in documents.columns], f"{spare}left.n_lines", f"{spare}left.n_removed_lines")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the line runs that earlier documents already hold."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
