"""Scores of a backoff language model with Good-Turing discounts.

The probability of a token after its context is its discounted share of the
context's occurrences if the n-gram was seen, and otherwise the
context's backoff weight times the probability after the shorter context.
Backoff weights make the probabilities of each context add up to one.

Taken by logarithms this recursion is a sum over the token's n-grams: each
stored n-gram adds what it gains over backing off to its shorter form, and each
context its backoff weight.  So a text is scored by looking up its n-grams in
one table.  The most frequent entries, a fixed number, go to every task; only
the others are looked up by a shuffle, so no frequent word gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salecast.llm.common import (
    broadcast_if_small, checkpointed, hash_words, mix, read_table, split_words, stored, text_slices,
)

ORDER = 2
# Counts up to this one are discounted.
DISCOUNTED = 5
# Entries of the model that every task holds.
FREQUENT = 500_000
# Size of the filter that spares lookups of n-grams the model doesn't hold: 2 ** 27 bits, 16 MB.
FILTER_BITS = 27
# Text handled at once; its n-grams take a hundred times as much memory.
SLICE_BYTES = 1_500_000

END = np.uint64(0x5851F42D4C957F2D)
GRAMS = "order int, context long, suffix long, n long"


def start_of(order: int) -> np.uint64:
    """Stands for the context of a text's first token."""
    return mix(np.array([order], np.uint64) + END)[0]


def gram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Keys of n-grams from those of their first and their last n - 1 tokens."""
    return mix(mix(contexts) + suffixes)


def token_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Tokens per text, and for each length of n-grams (context, suffix, key) by last token.

    Texts are lower-cased from A to Z only and closed by an end token.
    """
    bounds, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    ends = bounds[1:] + np.arange(len(texts))
    keys = np.empty(len(words) + len(texts), np.uint64)
    inner = np.ones(len(keys), bool)
    inner[ends] = False
    keys[ends], keys[inner] = END, hash_words(words)
    starts = np.concatenate(([0], ends[:-1] + 1))
    grams = [(np.zeros_like(keys), keys, keys)]
    for length in range(2, order + 1):
        contexts = np.roll(keys, 1)
        contexts[starts] = start_of(length)
        suffixes, keys = keys, gram_keys(contexts, keys)
        grams.append((contexts, suffixes, keys))
    return np.diff(bounds) + 1, grams


def count_grams(texts: DataFrame, order: int = ORDER) -> tuple[DataFrame, dict[str, int]]:
    """Stored n-gram counts (order, context, suffix, n), partitioned by order, and their totals.

    Totals are ``tokens``, distinct ``words``, ``texts``, and how many n-grams of
    each order have each small count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                for length, (contexts, suffixes, keys) in enumerate(
                        token_grams(part.column("text"), order)[1], 1):
                    _, at, n = np.unique(keys, return_index=True, return_counts=True)
                    by_context = np.argsort(contexts[at])  # equal contexts side by side shuffle smaller
                    at, n = at[by_context], n[by_context]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), length, np.int32)), pa.array(contexts[at].view(np.int64)),
                         pa.array(suffixes[at].view(np.int64)), pa.array(n)],
                        names=["order", "context", "suffix", "n"])

    counts = (texts.select("text").mapInArrow(run, GRAMS)
              .groupBy("order", "context", "suffix").agg(F.sum("n").alias("n")))
    word, seen = F.col("order") == 1, Observation()
    end = int(np.array([END]).view(np.int64)[0])
    sums = {"tokens": F.sum(F.when(word, F.col("n"))), "words": F.count(F.when(word, 1)),
            "texts": F.sum(F.when(word & (F.col("suffix") == end), F.col("n")))}
    sums |= {f"{k}-grams seen {r}": F.count(F.when((F.col("order") == k) & (F.col("n") == r), 1))
             for k in range(2, order + 1) for r in range(1, DISCOUNTED + 2)}
    table = stored(counts.observe(seen, *[column.alias(name) for name, column in sums.items()]), "ngrams", ["order"])
    return table, {name: value or 0 for name, value in seen.get.items()}


def discounts(seen: list[int]) -> list[float]:
    """Factors for counts 1, 2, ... from the numbers of n-grams seen once, twice, ...

    Good-Turing estimates, scaled so that higher counts need no discount.  Where
    too little was seen for an estimate, half an occurrence is taken off.
    """
    factors = []
    common = len(seen) * seen[-1] / seen[0] if seen[0] else 1.0
    for r in range(1, len(seen)):
        factor = 0.0
        if seen[r - 1] and common < 1:
            factor = ((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common)
        factors.append(factor if 0 < factor <= 1 else 1 - 0.5 / r)
    return factors


def build_model(texts: DataFrame, order: int = ORDER) -> tuple[DataFrame, dict[str, float]]:
    """The lookup table (key, n, score, base, known) of a model of (text), and its constants.

    ``score`` is what an n-gram adds to a text's log10 probability, beside the
    constants ``start`` per text and ``token`` per token; ``base`` is the same for
    single tokens with one added to each count.
    """
    table, totals = count_grams(texts, order)
    kept = ["n", "low", "total", "weight"]

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, suffix = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "suffix"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(gram_keys(context, suffix).view(np.int64))],
                names=[*kept, "key"])

    outcomes = totals["tokens"] + totals["words"] + 1
    level = (table.filter("order = 1").select(F.col("suffix").alias("key"), "n")
             .withColumn("p", (F.col("n") + 1) / outcomes).withColumn("score", F.log10(F.col("n") + 1)))
    levels, start = [], 0.0
    for length in range(2, order + 1):
        first = int(np.array([start_of(length)]).view(np.int64)[0])
        factor = F.lit(1.0)
        for r, value in enumerate(discounts([totals[f"{length}-grams seen {r}"]
                                             for r in range(1, DISCOUNTED + 2)]), 1):
            factor = F.when(F.col("n") == r, value).otherwise(factor)
        shorter = level.select(F.col("key").alias("suffix"), F.col("p").alias("low"))
        seen = (table.filter(F.col("order") == length).select("context", "suffix", "n")
                .join(broadcast_if_small(shorter), "suffix"))
        # Its n-grams add up to a context's occurrences.  One more than counted always
        # leaves something to back off to.
        total = F.sum("n") + 1
        weights = checkpointed(seen.groupBy("context").agg(total.alias("total"), F.log10(
            (1 - F.sum(factor * F.col("n")) / total) / F.greatest(1 - F.sum("low"), F.lit(1e-12))).alias("weight")))
        grams = (seen.join(broadcast_if_small(weights), "context")
                 .mapInArrow(with_keys, "n long, low double, total long, weight double, key long")
                 .withColumn("p", factor * F.col("n") / F.col("total")))
        weights = weights.drop("total")
        row = weights.filter(F.col("context") == first).first()
        start += row["weight"] if row else 0.0
        levels.append(level.join(weights.withColumnRenamed("context", "key"), "key", "left").select(
            "key", "n", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"),
            F.log10("p").alias("base") if length == 2 else F.lit(0.0).alias("base"),
            F.lit(int(length == 2)).alias("known")))
        level = grams.select("key", "n", "p", (
            F.log10("p") - F.log10("low") - F.col("weight")).alias("score"))
    levels.append(level.select("key", "n", "score", F.log10("p").alias("base") if order == 1 else
                               F.lit(0.0).alias("base"), F.lit(int(order == 1)).alias("known")))
    entries = levels[0]
    for other in levels[1:]:
        entries = entries.union(other)
    # The lowest bit marks entries; rows that look nothing up leave it out.
    entries = entries.select(F.col("key").bitwiseOR(F.lit(1)).alias("key"), "n", "score", F.when(
        F.col("known") == 1, F.col("base") + float(np.log10(outcomes))).otherwise(0.0).alias("base"), "known")
    return stored(entries, "language-model"), {
        "start": start, "token": -float(np.log10(outcomes)), "tokens": totals["tokens"]}


def frequent_entries(model: DataFrame, most: int = FREQUENT) -> pa.Table:
    """The entries with the highest counts, at most ``most``, sorted by key."""
    size = F.floor(F.log2("n")).cast("int")
    bins = {r["size"]: r["count"] for r in model.groupBy(size.alias("size")).count().collect()}  # 63 at most
    least, held = 63, 0
    while least > 0 and held + bins.get(least - 1, 0) <= most:
        least -= 1
        held += bins.get(least, 0)
    return (model.filter(F.col("n") >= 2 ** least).select("key", "score", "base", "known").toArrow()
            .sort_by("key"))


def key_filter(model: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all keys set.

    Keys whose bit is not set are in no entry and needn't be looked up.  The more
    entries there are the fewer lookups it spares, but it never misses an entry.
    """
    place = F.shiftrightunsigned("key", 1).bitwiseAND((1 << FILTER_BITS) - 1)
    words = (model.select(F.shiftrightunsigned(place, 6).alias("word"), place.bitwiseAND(63).alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit AS int))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def score_texts(documents: DataFrame, model: DataFrame, constants: dict[str, float],
                order: int = ORDER) -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every document of (id, text).

    Null and empty texts hold the end token alone.
    """
    frequent = frequent_entries(model)
    shared = documents.sparkSession.sparkContext.broadcast(
        [key_filter(model), *[frequent[c].to_numpy() for c in ("key", "score", "base", "known")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, keys, *values = shared.value
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                tokens, grams = token_grams(part.column("text"), order)
                ids = part.column("id").to_numpy()
                owner = np.repeat(np.arange(len(ids)), tokens)
                sums = [np.zeros(len(ids)) for _ in values]
                for _, _, wanted in grams:
                    wanted = (wanted | np.uint64(1)).view(np.int64)
                    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
                    held = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
                    for total, value in zip(sums, values):
                        total += np.bincount(owner[held], value[at[held]], len(ids))
                    place = (wanted.view(np.uint64) >> np.uint64(1)) & np.uint64((1 << FILTER_BITS) - 1)
                    listed = (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                    ask = listed & ~held
                    yield rows(ids[owner[ask]], wanted[ask])
                own = (mix(ids.view(np.uint64)) & ~np.uint64(1)).view(np.int64)
                yield rows(ids, own, tokens, *sums)

    def rows(ids, keys, tokens=None, score=None, base=None, known=None) -> pa.RecordBatch:
        columns = [(tokens, pa.int64()), (score, pa.float64()), (base, pa.float64()), (known, pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys)] + [
            pa.nulls(len(ids), kind) if c is None else pa.array(c).cast(kind) for c, kind in columns],
            names=["id", "key", "tokens", "own_score", "own_base", "own_known"])

    found = documents.select("id", "text").mapInArrow(
        run, "id long, key long, tokens long, own_score double, own_base double, own_known long")
    # Most rows only ask for an entry: they are shuffled without the sums.
    asked = found.join(model.select("key", "score", "base", "known"), "key", "left")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.coalesce(f"own_{column}", column)), F.lit(0))

    return asked.groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"), total("known").cast("long").alias("n_known"),
        total("base").alias("base_score"), total("score").alias("score")).select(
        "id", "n_tokens", "n_known", (F.col("base_score") + constants["token"] * F.col("n_tokens")).alias("base_score"),
        (F.col("score") + constants["start"] + constants["token"] * F.col("n_tokens")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from the model."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model, constants = build_model(documents.filter(~held_out))
    return (score_texts(documents.select(F.col("doc_id").alias("id"), "text"), model, constants)
            .withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(constants["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"))
