"""Quality rules: word statistics per document and cross-document line frequency.

A line that many different documents of one host carry is page furniture, not
content.  Lines are normalised and hashed, the documents that carry each hash
are counted per host, lines above the limit count as removed, and a document left
with too little text is rejected.  Everything runs as DataFrame expressions; no
Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.llm.common import SPACES, broadcast_if_small, checkpointed, let, read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A line is furniture once more than this many different documents of a host have it.
MAX_LINE_DOCUMENTS = 50
# A document is depleted when less than this share of its characters remains.
MIN_LEFT_SHARE = 0.3


def words_of(text: Column) -> Column:
    """Array of the words of a text, empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows that occur at least twice in the same text.

    Windows are hashed and sorted with their positions, so that equal ones
    meet; the union of the repeated windows is then summed from left to right.
    The cost is n log n in the number of words, also for very long texts.
    """
    def covered(starts: Column) -> Column:
        last = F.size(starts) - 1
        return F.aggregate(
            F.sequence(F.lit(0), last), F.lit(0).cast("long"),
            lambda total, k: total + F.when(k == last, F.lit(window)).otherwise(
                F.least(F.lit(window), F.get(starts, k + 1) - F.get(starts, k))))

    def repeated_starts(ranked: Column) -> Column:
        def same(k, other):
            return F.coalesce(F.get(ranked, k)["hash"] == F.get(ranked, other)["hash"], F.lit(False))
        again = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1),
                         lambda k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(again, lambda k: F.get(ranked, k)["at"]))

    def total(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")
                      ).otherwise(let(let(ranked, repeated_starts), covered))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) <= window, F.lit(0).cast("long")).otherwise(let(hashes, total))


def text_statistics(text: Column) -> Column:
    """Struct of word and line statistics of one text; all zero for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long")
            ).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def normalised_lines(text: Column) -> Column:
    """Lines of a text as (hash, characters), ignoring case, digits and spacing."""
    plain = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(
        F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), SPACES, " ")))
    return F.transform(F.filter(plain, lambda line: line != ""), lambda line: F.struct(
        F.xxhash64(line).alias("hash"), F.length(line).cast("long").alias("chars")))


def frequent_lines(lines: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(host, hash) of lines that more than ``max_documents`` different documents carry.

    ``content`` is a hash of all lines of a document, so that copies count as one
    and a much-copied document doesn't look like furniture.  Rows are first
    reduced to distinct (host, hash, content) and then counted, both with partial
    sums before the shuffle, so no host or line gathers in one task.
    """
    return (lines.groupBy("host", "hash", "content").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents"))
            .filter(F.col("documents") > max_documents).select("host", "hash"))


def screen_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     host_column: str = "source", max_line_documents: int = MAX_LINE_DOCUMENTS,
                     min_left_share: float = MIN_LEFT_SHARE) -> DataFrame:
    """Statistics and verdict for every document; one row per input row.

    Returns the id column, the statistics of :func:`text_statistics`,
    ``line_chars`` and ``removed_chars`` (characters of normalised lines, and of
    those that are furniture), ``base_failed`` and ``kept``.  Null and empty
    texts have no words and fail; null hosts form one host of their own.  Ids
    must be unique.  An empty table gives an empty result.
    """
    profile = checkpointed(documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        text_statistics(F.col(text_column)).alias("stats"),
        normalised_lines(F.col(text_column)).alias("lines")))
    lines = profile.select("id", "host", F.xxhash64("lines.hash").alias("content"), F.inline("lines"))
    frequent = checkpointed(frequent_lines(lines, max_line_documents))
    removed = (lines.join(broadcast_if_small(frequent), ["host", "hash"], "left_semi")
               .groupBy("id").agg(F.sum("chars").alias("removed_chars")))
    line_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    removed_chars = F.coalesce("removed_chars", F.lit(0).cast("long"))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (profile.join(removed, "id", "left")
            .select(F.col("id").alias(id_column), "stats.*", line_chars.alias("line_chars"),
                    removed_chars.alias("removed_chars"))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("line_chars") - F.col("removed_chars")
                >= min_left_share * F.col("line_chars"))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    return screen_documents(read_table(spark, sf_dir, "documents"))
