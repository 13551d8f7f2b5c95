import random

from salecast.llm.mixing import mix_documents

SCHEMA = "doc_id long, text string, rate string, p0 int"
WORDS = {"news": ["vote", "party", "law"], "code": ["loop", "array", "null"]}


def corpus(seed, n):
    """Documents of one domain, or half and half, and their domains."""
    rng = random.Random(seed)
    common = [f"w{i}" for i in range(500)]
    rows, domains = [], []
    for i in range(n):
        domain = ("news", "news", "code", None)[i % 4]
        marks = WORDS[domain] if domain else WORDS["news"][:2] + WORDS["code"][:2]
        rows.append((i, " ".join(rng.choices(common, k=80) + marks), "clash", 0))
        domains.append((i, domain if i % 3 == 0 else None))
    return rows, domains


def test_expected_totals_meet_the_targets(spark):
    rows, domains = corpus(1, 1200)
    rows += [(5000, None, "", 0), (5001, "", "", 0), (5002, " \n", "", 0)]
    got = mix_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        domains, "id long, domain string"), {"news": 0.4, "code": 0.6}).toPandas().set_index("doc_id")
    assert len(got) == len(rows)
    assert got.rate.between(0, 1).all() and got.tokens[5000] == 0
    totals = [(got.rate * got.tokens * got[f"p_{d}"]).sum() for d in WORDS]
    assert abs(totals[0] / sum(totals) - 0.4) < 0.02
    taken = [(got.copies * got.tokens * got[f"p_{d}"]).sum() for d in WORDS]
    assert abs(taken[0] / sum(taken) - 0.4) < 0.05
    assert got.p_news[[i for i in range(1200) if i % 4 < 2]].min() > 0.8
    assert got.p_code[[i for i in range(1200) if i % 4 == 2]].min() > 0.8


def test_scarce_unwanted_text_does_not_shrink_the_mix(spark):
    rows, domains = corpus(2, 1200)
    code = [i for i in range(1200) if i % 4 == 2]
    rows = [r for r in rows if r[0] % 4 < 2 or r[0] in code[:12]]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = [(i, "news" if i % 4 < 2 else "code") for i, *_ in rows]
    for known, targets in ((labels, {"news": 0.8, "code": 0.2}), (labels, {"news": 0.995, "code": 0.005}),
                           ([x for x in labels if x[1] == "news"], {"news": 0.9, "code": 0.1}),
                           ([], {"news": 0.9, "code": 0.1})):
        got = mix_documents(documents, spark.createDataFrame(known, "id long, domain string"), targets,
                            at_most=["code"]).toPandas().set_index("doc_id")
        news = got[got.index % 4 < 2]
        assert (news.rate * news.tokens).sum() > 0.97 * news.tokens.sum(), targets
        if targets["code"] == 0.005:
            assert (got.rate * got.tokens * got.p_code).sum() < 0.007 * (got.rate * got.tokens).sum()


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "id long, domain string")
    rows = spark.createDataFrame([(1, "a b c", "", 0)], SCHEMA)
    assert mix_documents(rows, none, {"news": 1.0, "code": 1.0}).count() == 1
    assert mix_documents(rows.limit(0), none, {"news": 1.0, "code": 1.0}).count() == 0
