import random

import numpy as np
import pytest
import xxhash

from salecast.llm import simhash
from salecast.llm.simhash import near_duplicates, walk_nodes

SCHEMA = "doc_id long, text string, print string, node int"


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    group = {k: k for k in prints}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: root(k) for k in keys}


@pytest.mark.parametrize("task_size", [1 << 15, 8])
def test_equals_comparing_all_pairs(spark, monkeypatch, task_size):
    monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", task_size)
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "A b", "a\x0bB c"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 400))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(3 * i + 1, t, "clash", 0) for i, t in enumerate(texts)]
    prints = {k: plain_fingerprint(t) for k, t, *_ in rows}
    want = plain_groups(prints, 2)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(rows) - 20


def test_trie_walk_finds_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 6), dtype=np.uint64)
    values = np.unique(np.concatenate((base, (base[:, None] ^ flips).ravel(), [np.uint64(0)])))
    pairs = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
             if (int(values[i]) ^ int(values[j])).bit_count() <= 2}
    found = []
    walk_nodes(values, values, 0, 2, lambda a, b: found.extend(zip(a.tolist(), b.tolist())))
    assert len(found) == len(pairs) and {tuple(sorted(p)) for p in found} == pairs


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
