"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from salecast.llm import search
from salecast.llm.common import read_table
from support import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _all_scores(documents, items, best=20):
    counted = {i: Counter(_terms(t)) for i, t in documents if _terms(t)}
    n, total = len(counted), sum(sum(c.values()) for c in counted.values())
    df = Counter(t for c in counted.values() for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted.items():
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def _search(spark, documents, items, **options):
    return sorted(map(tuple, search.ranked_documents(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), **options).collect()))


def test_all_documents_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 64)
    documents, items = (read_table(spark, data_dir("odd"), t) for t in ("documents", "benchmark"))
    got = sorted(map(tuple, search.ranked_documents(documents.coalesce(1), items).collect()))
    assert got == _all_scores([(r.doc_id, r.text) for r in documents.collect()],
                              [(r.item_id, r.text) for r in items.collect()])


def test_skipping_never_loses_a_document():
    """Blocks in a row, so that later ones are searched with a score to pass."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    documents = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(30)], k=rng.randint(1, 40))))
                 for i in range(600)]
    items = [(q, " ".join(rng.choices(words, k=rng.randint(1, 8)))) for q in range(25)]
    import numpy as np
    import pyarrow as pa

    starts, terms = search.split_terms(pa.array([t for _, t in items]))
    vocabulary = terms.unique()
    [lists] = search._term_lists([pa.RecordBatch.from_pydict(
        {"id": [d for d, _ in documents], "text": [t for _, t in documents]})], vocabulary)
    length = lists.column("length").to_numpy()
    spread = Counter(t for terms in lists.column("terms").to_pylist() for t in terms)
    weights = np.array([search.term_weight(600, spread[t]) for t in range(len(vocabulary))])
    numbers = pa.compute.index_in(terms, vocabulary).to_numpy(zero_copy_only=False)
    queries = [search.Query(q, *np.unique(numbers[a:b], return_counts=True))
               for (q, _), a, b in zip(items, starts, starts[1:])]
    old, search.BLOCK_DOCUMENTS = search.BLOCK_DOCUMENTS, 16
    try:
        [found] = search._search([lists], queries, weights, 600, int(length.sum()), 5)
    finally:
        search.BLOCK_DOCUMENTS = old
    got = sorted(zip(*(found.column(c).to_pylist() for c in ("item_id", "doc_id", "score"))))
    assert got == sorted((i, d, s) for i, _, d, s in _all_scores(documents, items, 5))


def test_nulls_ties_long_texts_and_empty_tables(spark):
    documents = [(3, "Red apple"), (1, "red APPLE"), (2, None), (4, ""), (5, "!?"), (6, "pear " * 200_000),
                 (7, "Äpfel äpfel")]
    items = [(1, "apple, apple"), (2, None), (3, "pear"), (4, "ÄPFEL äpfel"), (5, "plum")]
    got = _search(spark, documents, items)
    assert got == _all_scores(documents, items)
    assert [r[:3] for r in got if r[0] == 1] == [(1, 1, 1), (1, 2, 3)]
    assert _search(spark, [], items) == [] and _search(spark, documents, []) == []
