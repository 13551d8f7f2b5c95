import math
import random
from collections import Counter

import pytest

from salecast.llm import language_model
from salecast.llm.language_model import build_model, discounts, score_texts

SCHEMA = "id long, text string, score string, n int"


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lower.translate(str.maketrans("\t\n\x0b\f\r", "     ")).split(" ") if w] + ["</s>"]


class Plain:
    """The same model with dictionaries, evaluated by recursion."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order)]
        self.totals = Counter()
        for text in texts:
            own = ["<s>"] * (order - 1) + tokens(text)
            for i in range(order - 1, len(own)):
                for k in range(order):
                    gram = tuple(own[i - k:i + 1])
                    self.counts[k][gram] += 1
                    self.totals[gram[:-1]] += 1
        self.outcomes = self.totals[()] + len(self.counts[0]) + 1
        self.factors = [None] + [discounts([sum(c == r for c in grams.values()) for r in range(1, 7)])
                                 for grams in self.counts[1:]]
        self.after = {}
        for grams in self.counts[1:]:
            for gram in grams:
                self.after.setdefault(gram[:-1], []).append(gram)

    def stored(self, gram):
        n, factors = self.counts[len(gram) - 1][gram], self.factors[len(gram) - 1]
        return (factors[n - 1] if n <= 5 else 1) * n / (self.totals[gram[:-1]] + 1)

    def probability(self, gram):
        if len(gram) == 1:
            return (self.counts[0][gram] + 1) / self.outcomes
        if self.counts[len(gram) - 1][gram]:
            return self.stored(gram)
        seen = self.after.get(gram[:-1], [])
        left = 1 - sum(map(self.stored, seen))
        return left / (1 - sum(self.probability(g[1:]) for g in seen)) * self.probability(gram[1:])

    def score(self, text, order):
        own = ["<s>"] * (order - 1) + tokens(text)
        return sum(math.log10(self.probability(tuple(own[i - order + 1:i + 1])))
                   for i in range(order - 1, len(own)))


@pytest.mark.parametrize("order, frequent", [(1, 1000), (2, 1000), (2, 5), (3, 20)])
def test_equals_the_recursion(spark, monkeypatch, order, frequent):
    monkeypatch.setattr(language_model.frequent_entries, "__defaults__", (frequent,))
    rng = random.Random(order)
    words = ["The", "the", "a", "é", "b,", "c", "d"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [9] * 7 + [1] * 60, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " \n", "a  b,\tc\x0bd"]
    held = ["unseen words here", "a a a", "", None, "The é w1 w2 new the a"]
    model, constants = build_model(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA), order)
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts + held)]
    got = {r.id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), model, constants, order).collect()}
    plain = Plain(texts, order)
    assert len(got) == len(rows) and constants["tokens"] == plain.totals[()]
    for i, text, *_ in rows:
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum((w,) in plain.counts[0] for w in own))
        assert math.isclose(got[i].base_score, sum(math.log10(plain.probability((w,))) for w in own), rel_tol=1e-9)
        assert math.isclose(got[i].score, plain.score(text, order), rel_tol=1e-9), text
    if order > 1:
        for context in (("the",), ("w3",), ("nowhere",)):
            context = ("a",) * (order - 2) + context
            total = sum(plain.probability(context + w) for w in plain.counts[0]) + plain.probability(context + ("?",))
            assert math.isclose(total, 1, rel_tol=1e-9)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    model, constants = build_model(none)
    assert score_texts(none, model, constants).count() == 0
    assert score_texts(spark.createDataFrame([(1, "a b", "", 0)], SCHEMA), model, constants).count() == 1
