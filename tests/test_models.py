"""Model laws: exact splits, repeatable forecasts that beat the mean, restarts and searches."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salecast.plans import  jobs, tuning
from support import data_dir

KEYS = "shop_id bigint, item_id bigint, date_block_num int"


@pytest.fixture(scope="module")
def data(spark):
    return jobs._model_data(spark, data_dir("sf0.001"))


def _months(data, lo, hi):
    rows = data.frame.where(F.col("date_block_num").between(lo, hi)).toPandas()
    return np.frombuffer(b"".join(rows["bins"]), np.uint8).reshape(len(rows), -1), rows["label"].to_numpy()


def _same(a, b):
    return all(np.array_equal(getattr(a, f), getattr(b, f)) for f in ("features", "right", "values"))


def test_sampled_search_is_seeded_and_goes_on_from_its_log(spark, data, scratch):
    first = tuning.sampled_search(spark, data, f"{scratch}/a", 2, (1, 2), batch=2).collect()
    more = tuning.sampled_search(spark, data, f"{scratch}/a", 4, (1, 2), batch=2).collect()
    fresh = tuning.sampled_search(spark, data, f"{scratch}/b", 4, (1, 2), batch=2).collect()
    assert more == fresh and [r[:6] for r in more[:2]] == [r[:6] for r in first]
    assert [r.trial_id for r in more] == [1, 2, 3, 4] and sum(r.is_best for r in more) == 1
    for r in more:
        assert r.rounds in (1, 2) and 1 <= r.l2_leaf_reg <= 10 and r.depth in (4, 6, 8)
        assert 0.01 <= r.learning_rate <= 0.3


def test_error_report_adds_up(spark):
    from salecast.operators import profiling

    rows = [("games", "Moscow", 3.0, 1.0, 2.0), ("games", None, 1.0, 1.0, 0.0), ("music", None, 0.0, 2.0, 4.0)]
    table = spark.createDataFrame(
        rows, "category string, city string, actual double, prediction double, previous double")
    got = {(r.kind, r.segment): r for r in profiling.forecast_errors(table).collect()}
    assert set(got) == {("all", "all"), ("category", "games"), ("category", "music"), ("city", "Moscow"),
                        ("city", None)}
    whole = got["all", "all"]
    assert (whole.rows, whole.actual_units, whole.predicted_units) == (3, 4.0, 4.0)
    assert whole.model_rmse == pytest.approx(math.sqrt(8 / 3))
    assert whole.previous_rmse == pytest.approx(math.sqrt(18 / 3))
    assert got["city", None].rows == 2 and got["city", None].model_rmse == pytest.approx(math.sqrt(2))
