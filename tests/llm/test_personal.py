"""Personal data against plain regular expressions.  All addresses and numbers are made up."""

import hashlib
import re


from salecast.llm import personal
from salecast.llm.common import read_table
from support import data_dir

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def _plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if ((kind == "ip" and any(int(p) > 255 for p in m[0].split(".")))
                    or (kind == "card" and not (16 <= len(digits) <= 19 and _luhn(digits)))
                    or (kind == "phone" and not 8 <= len(digits) <= 15)):
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


TRICKY = [
    "a@b.c@d.e", "a@b.c_d@e.f", "x@y", "@a.b", "é.é1@host-2.org!", "a..b@-.-", "a@b..c", "1.2.3.4.5.6.7.8.9",
    "256.1.1.1", "001.02.3.255", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1111 2", "5 4111111111111111",
    "4111  1111111111111111", "4111111111111112", "41111111111111111111111", "+1 (017) 555-7713", "++49 30 1234567.",
    "+1", "+1 2", "+12345678901234567", "😀 a@b.cd 😀 1.1.1.1", "", None, "9" * 60_000, "a" * 60_000, "1." * 20_000,
    "a@" * 3_000,
]


def _certain(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {i: [] for i in range(len(texts))}
    order = personal.KINDS.index
    for r in personal.personal_spans(rows).filter("certain").collect():
        out[r.id].append((order(r.kind), r.start, f"{r.kind}:{r.start}:{r.end}"))
    return [[text for *_, text in sorted(out[i])] for i in range(len(texts))]


def test_certain_spans_equal_plain_patterns(spark):
    got = _certain(spark, TRICKY)
    for text, spans in zip(TRICKY, got):
        assert spans == _plain_spans(text), (text or "")[:50]


def test_whole_table(spark):
    texts = {r.doc_id: r.text for r in read_table(spark, data_dir("odd"), "documents").collect()}
    rows = personal.document_personal_data(spark, data_dir("odd")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = _plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s.startswith(k + ":") for s in plain) for k in personal.KINDS]
        assert set(filter(None, plain)) <= set(r.spans.split(","))


def test_trees_add_proposals_that_look_alike(spark):
    """Phones in known places teach the trees; order numbers are what they must leave alone."""
    rows = [(i, f"Please call +1 (20{i % 10}) 555-{1000 + i} today.") for i in range(200)]
    rows += [(1000 + i, f"Your order id {10_000_000 + 37 * i} was sent.") for i in range(200)]
    rows += [(5000, "Please call +1 (201) 555-1234567890123 today."), (5001, "Please call (201) 555-1234 today.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    added = personal.personal_spans(table).filter("NOT certain").collect()
    assert not [r for r in added if 1000 <= r.id < 5000]
    assert (5001, 12, 26) in [(r.id, r.start, r.end) for r in added]


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    learnt = []

    class Counting(personal.GBTClassifier):
        def fit(self, dataset, params=None):
            learnt.append(dataset.count())
            return super().fit(dataset, params)

    monkeypatch.setattr(personal, "GBTClassifier", Counting)
    monkeypatch.setattr(personal, "TREES", 1)
    # Made-up phone numbers and order numbers, one in each text.
    table = spark.range(21_000).selectExpr(
        "id AS doc_id", "concat('number ', if(id % 2 = 0, '+1201', ''), 5550000 + id, '0 here') AS text")
    personal.personal_spans(table)
    assert len(learnt) == 2 and sum(learnt) == 21_000


def test_empty_table(spark):
    assert personal.personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
