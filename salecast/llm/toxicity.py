"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for every term, a factorization machine learns a short vector
for each, and the product of two vectors says what the pair adds.  So an insult
can count for more beside a mention of a group than the sum of both.

Terms are words and their first letters, which stand for the stem in any
language.  Only terms whose counts differ clearly between the labels take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salecast.llm.common import checkpointed, read_table, split_words, text_slices

STEM_LETTERS = (4, 5, 6)
# Labelled documents that the model is fitted on, at most (in expectation).
LABELLED_ROWS = 20_000
# Least G statistic of the terms that take part (about 1 in 10**7 by chance).
MIN_G = 30.0
FACTORS = 4
ROUNDS = 400
PENALTY = 1e-5
TOXIC_SCORE = 0.7


def document_terms(texts: pa.Array, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text's position, hashed term), each once; with ``only``, of these terms alone."""
    bounds, words = split_words(texts)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    coded = pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()").dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([[digest(w)] + [digest(w[:n] + "*") for n in STEM_LETTERS]
                       for w in coded.dictionary.to_pylist()], np.uint64)
    owner, codes = np.repeat(np.arange(len(texts)), np.diff(bounds)), coded.indices.to_numpy()
    if only is not None:
        useful = np.isin(hashes, only).any(axis=1)[codes]
        owner, codes = owner[useful], codes[useful]
    seen = np.unique(owner * len(hashes) + codes)  # each word once a text
    owner, terms = np.repeat(seen // len(hashes), hashes.shape[1]), hashes[seen % len(hashes)].ravel()
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])
    return owner[new], terms[new]


def telling_terms(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms that differ most between the labels of (text, label).

    Terms are counted by document, first within each batch and then by Spark; those
    that pass the test reach the driver, which the number of labelled rows bounds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                owner, terms = document_terms(part.column("text"))
                label = part.column("label").to_numpy(zero_copy_only=False)[owner]
                found, at, count = np.unique(terms, return_inverse=True, return_counts=True)
                toxic = np.bincount(at[label == 1], minlength=len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(count), pa.array(toxic)],
                    names=["term", "documents", "toxic"])

    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return np.empty(0, np.uint64)
    counts = (labelled.select("text", "label").mapInArrow(run, "term long, documents long, toxic long")
              .groupBy("term").agg(F.sum("documents").alias("n"), F.sum("toxic").alias("k")))

    def part(observed, expected):
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
    g = 2 * (part(F.col("k"), F.col("n") * share) + part(F.col("n") - F.col("k"), F.col("n") * (1 - share)))
    rows = (counts.select("term", g.alias("g")).filter(F.col("g") >= MIN_G).collect())
    return np.sort(np.array([r["term"] for r in rows], np.int64).view(np.uint64))


def known_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text's position, place in ``terms``) for the terms that take part."""
    owner, found = document_terms(texts, only=terms)
    if not len(found):
        return owner, owner
    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    held = terms[place] == found
    return owner[held], place[held]


def labelled_patterns(labelled: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of 0 and 1 for the terms of (text, label), their labels and their numbers.

    There are at most as many as labelled rows, and far fewer in practice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                owner, place = known_terms(part.column("text"), terms)
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(place))],
                    names=["label", "terms"])

    rows = (labelled.select("text", "label").mapInArrow(run, "label int, terms array<long>")
            .groupBy("terms", "label").count().orderBy("label", "terms").collect())
    given = np.zeros((len(rows), len(terms)))
    for i, row in enumerate(rows):
        given[i, row["terms"]] = 1.0
    return given, np.array([r["label"] for r in rows], float), np.array([r["count"] for r in rows], float)


def fit_machine(given: np.ndarray, labels: np.ndarray, counts: np.ndarray
                ) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, weights and vectors that minimise the logistic loss, by Adam steps."""
    share = counts / counts.sum()
    size = given.shape[1]
    start = np.random.default_rng(1).standard_normal(size * FACTORS) * 0.1
    values = np.concatenate(([0.0], np.zeros(size), start))
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1):
        weights, vectors = values[1:size + 1], values[size + 1:].reshape(size, FACTORS)
        sums = given @ vectors
        score = values[0] + given @ weights + ((sums ** 2).sum(axis=1) - given @ (vectors ** 2).sum(axis=1)) / 2
        error = share * (1 / (1 + np.exp(-np.clip(score, -500, 500))) - labels)
        by_term = given.T @ error
        slope = np.concatenate(([error.sum()], by_term, (
            given.T @ (error[:, None] * sums) - vectors * by_term[:, None]).ravel()))
        slope[1:] += PENALTY * values[1:]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        values = values - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return float(values[0]), values[1:size + 1], values[size + 1:].reshape(size, FACTORS)


def toxicity_scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """(id, score) for every document of (id, text), learnt from the rows (text, label).

    Scores lie between 0 and 1; labels are 0 or 1.  Null and empty texts have no
    terms and get the score of a text that says nothing.  Without rows of both
    labels, or without telling terms, every score is the share of label 1.
    """
    terms = telling_terms(labelled)
    if len(terms):
        intercept, weights, vectors = fit_machine(*labelled_patterns(labelled, terms))
    else:
        share = min(max(labelled.agg(F.avg("label")).first()[0] or 0.0, 1e-9), 1 - 1e-9)
        intercept, weights, vectors = np.log(share / (1 - share)), np.empty(0), np.empty((0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                owner, place = known_terms(part.column("text"), terms)
                total = np.bincount(owner, weights[place], part.num_rows) + intercept
                for v in vectors.T:
                    total += (np.bincount(owner, v[place], part.num_rows) ** 2
                              - np.bincount(owner, v[place] ** 2, part.num_rows)) / 2
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))],
                    names=["id", "score"])
    return documents.select("id", "text").mapInArrow(run, "id long, score double")


def score_documents(documents: DataFrame, labels: DataFrame, held_out) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document of (doc_id, text).

    ``labels`` has (doc_id, toxic); ``held_out`` is a condition on ``doc_id``.
    Labels that meet it, and null ones, are never learnt from.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out).select("doc_id", F.col("toxic").alias("label"))
    kept = LABELLED_ROWS / max(LABELLED_ROWS, known.count())
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(kept * 1_000_000))
    sample = checkpointed(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
                          .select("text", "label"))
    scores = toxicity_scores(documents.select(F.col("doc_id").alias("id"), "text"), sample)
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"),
                           F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
