import random

import pytest

from salecast.llm import common
from salecast.llm.substrings import SuffixAutomaton, remove_repeated_passages

SCHEMA = "doc_id long, text string, spans string, shard int"


def plain(rows, size=13):
    """Words left when each window is looked up among those of smaller ids."""
    split = {k: [w for w in (t or "").translate(str.maketrans("\t\n\x0b\f\r", "     ")).split(" ") if w]
             for k, t in rows}
    seen, left = set(), {}
    for key in sorted(split):
        words = split[key]
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(size)}
        left[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
        seen.update(windows)
    return left


@pytest.mark.parametrize("slice_bytes", [8_000_000, 2_000])
def test_equals_looking_up_every_window(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(common, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    few, many = list("abcde"), [f"w{i}ö" for i in range(2000)]
    passages = [rng.choices(many, k=n) for n in (12, 13, 14, 40, 300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a " * 40), (4, "a " * 13), (5, "a " * 12)]
    for key in range(6, 90):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choices(few if rng.random() < 0.1 else many, k=rng.randint(0, 60))
            part = list(rng.choice(passages))
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edit"
            words += part[rng.choice((0, 0, 5)):]
        rows.append((key * 7 % 1000 + 10, rng.choice((" ", "\n", "  ")).join(words)))
    got = remove_repeated_passages(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == plain(rows)


def test_automaton_knows_exactly_the_passages_added():
    rng = random.Random(1)
    for _ in range(200):
        texts = [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in texts:
            automaton.add(text)
        known = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        query = rng.choices("abc", k=30)
        assert automaton.matches(query) == [
            max([0] + [n for n in range(1, i + 2) if tuple(query[i + 1 - n:i + 1]) in known])
            for i in range(len(query))]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
