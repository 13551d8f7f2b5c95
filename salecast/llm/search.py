"""Ranked lexical search: the best documents for every query, skipping with term-pair bounds.

Documents are split into terms once, and only the queries' terms are kept, as one list of
(term, occurrences) per document.  Each task then goes through its documents in blocks.
Per block it has the documents of every term with their impact, the highest impact per
term, and, for pairs of terms of a query, the list of documents that hold both with the
highest joint impact.  A document's score can't pass the sum of its terms' bounds; a pair's
joint bound is often far below the sum of its two terms' own bounds, so more terms become
unable to lift a document into the results by themselves.  Documents that hold only such
terms are skipped, and the others are dropped as soon as what is missing can't lift them.
The results are exact; the bounds only save work.

Scores are whole numbers: see :func:`impacts` and :func:`term_weight`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salecast.llm.common import checkpointed, read_table, split_words, text_slices

BEST = 20
BLOCK_DOCUMENTS = 8192
# Queries searched in one pass; more queries take more passes over the stored lists.
QUERIES_PER_PASS = 5000
# ASCII letters are lower-cased; other ASCII characters but digits separate terms.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                 for c in range(256))


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Terms of each text: the first term's index per text (and the end), and all terms."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(1, np.int64), pa.array([], pa.string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    plain = (data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes() if data else b"").translate(TO_TERMS)
    return split_words(pa.StringArray.from_buffers(
        len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(plain)))


def term_weight(documents: int, with_term: int) -> int:
    """How telling a term is, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def impacts(weight, occurrences, length_norm):
    """What a term adds to a document's score; more occurrences add less and less."""
    return weight * ((1_000_000_000 * occurrences) // (1000 * occurrences + 12 * length_norm))


def length_norms(terms, documents: int, all_terms: int):
    """100 for a document of mean length, less for shorter and more for longer ones."""
    return 75 + (25 * terms * documents) // max(all_terms, 1)


def _term_lists(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            starts, terms = split_terms(part.column("text"))
            lengths = np.diff(starts)
            found = pc.fill_null(pc.index_in(terms, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(part.num_rows), lengths)
            kept = found >= 0
            pairs, counts = np.unique(owner[kept] * len(vocabulary) + found[kept], return_counts=True)
            owner, term = np.divmod(pairs, max(len(vocabulary), 1))
            ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                names=["id", "length", "terms", "counts"])


@dataclass(frozen=True)
class Query:
    """Terms of a query by number, and how often each is repeated."""

    id: int
    terms: np.ndarray
    repeats: np.ndarray


class Block:
    """Impacts of all query terms in a run of documents, with bounds of terms and pairs."""

    def __init__(self, ids: np.ndarray, documents: list[np.ndarray], impact: list[np.ndarray]):
        self.ids, self.documents, self.impact = ids, documents, impact
        self.highest = np.array([values.max(initial=0) for values in impact])
        self.joint: dict[tuple[int, int], int] = {}

    def joint_highest(self, a: int, b: int, repeat_a: int, repeat_b: int) -> int:
        """Most that both terms together add to any document of the block."""
        key = (a, b, repeat_a, repeat_b)
        if key not in self.joint:
            _, at_a, at_b = np.intersect1d(self.documents[a], self.documents[b], assume_unique=True,
                                           return_indices=True)
            both = self.impact[a][at_a] * repeat_a + self.impact[b][at_b] * repeat_b
            self.joint[key] = max(int(both.max(initial=0)), int(self.highest[a]) * repeat_a,
                                  int(self.highest[b]) * repeat_b)
        return self.joint[key]

    def best(self, query: Query, passed: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that may score ``passed`` or more, and surely all that do."""
        bounds = self.highest[query.terms] * query.repeats
        order = np.argsort(bounds, kind="stable")
        order = order[bounds[order] > 0]
        # Most that the first k terms add together, taken in pairs.
        upto = [0]
        for k in range(len(order)):
            alone = upto[k] + int(bounds[order[k]])
            if k and passed:
                a, b = order[k - 1], order[k]
                alone = min(alone, upto[k - 1] + self.joint_highest(
                    int(query.terms[a]), int(query.terms[b]), int(query.repeats[a]), int(query.repeats[b])))
            upto.append(alone)
        optional = max(k for k in range(len(upto)) if k == 0 or upto[k] < passed)
        needed = order[optional:]
        if not len(needed):
            return self.ids[:0], np.zeros(0, np.int64)
        score = np.zeros(len(self.ids), np.int64)
        for at in needed:
            score[self.documents[query.terms[at]]] += self.impact[query.terms[at]] * query.repeats[at]
        alive = np.flatnonzero(score)
        for k in range(optional - 1, -1, -1):
            alive = alive[score[alive] + upto[k + 1] >= passed]
            if not len(alive):
                break
            term = query.terms[order[k]]
            place = np.searchsorted(self.documents[term], alive)
            place[place == len(self.documents[term])] = 0
            there = self.documents[term][place] == alive
            score[alive[there]] += self.impact[term][place[there]] * query.repeats[order[k]]
        alive = alive[score[alive] >= max(passed, 1)]
        return self.ids[alive], score[alive]


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, all_terms: int):
    """Documents gathered to blocks, their term lists turned round to lists of documents."""
    waiting, held = [], 0

    def block():
        table = pa.Table.from_batches(waiting).combine_chunks()
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        term = pc.list_flatten(table["terms"]).to_numpy()
        count = pc.list_flatten(table["counts"]).to_numpy().astype(np.int64)
        norm = length_norms(table["length"].to_numpy(), documents, all_terms)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        impact = impacts(weights[term], count, norm[owner])
        order = np.argsort(term, kind="stable")
        cuts = np.searchsorted(term[order], np.arange(1, len(weights)))
        return Block(table["id"].to_numpy(), np.split(owner[order], cuts), np.split(impact[order], cuts))

    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            part = batch.slice(start, BLOCK_DOCUMENTS)
            if held + part.num_rows > BLOCK_DOCUMENTS:
                yield block()
                waiting, held = [], 0
            waiting.append(part)
            held += part.num_rows
    if held:
        yield block()


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], weights: np.ndarray, documents: int,
            all_terms: int, best: int) -> Iterator[pa.RecordBatch]:
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for block in _blocks(batches, weights, documents, all_terms):
        for at, query in enumerate(queries):
            ids, scores = found[at]
            passed = int(scores[-1]) if len(scores) == best else 0
            more_ids, more_scores = block.best(query, passed)
            if len(more_ids):
                ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more_scores])
                order = np.lexsort((ids, -scores))[:best]
                found[at] = ids[order], scores[order]
    sizes = [len(ids) for ids, _ in found]
    if sum(sizes):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q.id for q in queries], sizes), pa.int64()),
             pa.array(np.concatenate([ids for ids, _ in found]), pa.int64()),
             pa.array(np.concatenate([scores for _, scores in found]), pa.int64())],
            names=["item_id", "doc_id", "score"])


def _search_pass(documents: DataFrame, rows: list, best: int) -> DataFrame:
    """Every query's best documents of each task."""
    starts, terms = split_terms(pa.array([r.text for r in rows], pa.string()))
    vocabulary = terms.unique()
    lists = checkpointed(documents.mapInArrow(
        partial(_term_lists, vocabulary=vocabulary),
        "id long, length long, terms array<int>, counts array<int>"))
    count, total = lists.filter("length > 0").agg(F.count("id"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row per distinct term of the queries.
    spread = {r.term: r["count"] for r in lists.select(F.explode("terms").alias("term")).groupBy("term")
              .count().collect()}
    weights = np.array([term_weight(count, spread.get(t, 0)) for t in range(len(vocabulary))], np.int64)
    numbers = pc.index_in(terms, vocabulary).to_numpy(zero_copy_only=False)
    queries = [Query(r.item_id, *np.unique(numbers[a:b], return_counts=True))
               for r, a, b in zip(rows, starts, starts[1:]) if b > a]
    return lists.mapInArrow(partial(_search, queries=queries, weights=weights, documents=count,
                                    all_terms=total, best=best), "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The ``best`` documents for every query (item_id, text), by score and then by id.

    Returns item_id, rank from 1, doc_id and score; documents without any of the terms are
    never returned.  Null and empty texts have no terms; they neither find nor are found,
    and don't count as documents.  Queries of one id are searched as one text.  Empty
    tables give an empty result.  Queries are read in passes of a bounded number.
    """
    queries = queries.groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")).filter("item_id IS NOT NULL")
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = None
    for number in range(passes):
        rows = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").collect()
        part = _search_pass(texts, rows, best)
        found = part if found is None else found.unionByName(part)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item by their words."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
