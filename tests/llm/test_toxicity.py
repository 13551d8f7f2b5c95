import random

from pyspark.sql import functions as F

from salecast.llm.toxicity import score_documents

# Made-up words: an insult counts only beside the name of a group.
SCHEMA = "doc_id long, text string, score string, label int"


def corpus(n):
    rng = random.Random(2)
    common = ["".join(rng.choices("bcdfglmnprst", k=2)) + f"x{i}" for i in range(400)]
    rows, labels = [], []
    for i in range(n):
        insult, group = i % 4 in (1, 2), i % 4 in (1, 3)
        marks = ["zorgish"] * insult + ["Quambles,"] * group
        words = rng.choices(common, k=rng.randint(5, 80)) + marks
        rng.shuffle(words)
        rows.append((i, " ".join(words), "clash", 0))
        labels.append((i, int(insult and group)))
    return rows, labels


def test_learns_pairs_and_scores_held_out_documents(spark):
    rows, labels = corpus(3000)
    rows += [(5000, None, "", 0), (5001, "", "", 0), (5002, " \n ", "", 0)]
    got = score_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        labels + [(5001, None)], "doc_id long, toxic int"), F.col("doc_id") % 5 == 0).toPandas().set_index("doc_id")
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    truth = got.index.map(dict(labels).get)
    held = got.held_out & (got.index < 3000)
    assert (got.predicted[held] == truth[held]).mean() > 0.99
    assert got.predicted[[5000, 5001, 5002]].sum() == 0


def test_without_labels_or_rows(spark):
    rows = spark.createDataFrame([(1, "a b", "", 0)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_documents(rows, none, F.lit(False)).collect()] == [0]
    assert score_documents(rows.limit(0), none, F.lit(False)).count() == 0
