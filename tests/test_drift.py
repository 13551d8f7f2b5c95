"""Feature drift against a direct comparison of all values."""

import numpy as np
from salecast.operators.features import feature_columns
from salecast.plans import jobs
from support import data_dir


def test_drift_of_every_feature(spark):
    base = data_dir("sf0.001")
    got = {r.feature: r for r in jobs.feature_drift(spark, base).collect()}
    assert sorted(got) == sorted(feature_columns())
    rows = jobs.stored_model_table(spark, base).toPandas()
    train, ahead = rows[rows.date_block_num < 33], rows[rows.date_block_num == 34]
    for name, r in got.items():
        if name in ("category", "city"):
            a, b = (part[name].fillna("\0").value_counts(normalize=True) for part in (train, ahead))
            assert r.train_mean is None and r.forecast_mean is None
            assert abs(r.distance - a.sub(b, fill_value=0).abs().sum() / 2) < 1e-9
            assert abs(r.unseen_share - b[~b.index.isin(a.index)].sum()) < 1e-9
            continue
        a, b = np.sort(train[name].to_numpy(float)), np.sort(ahead[name].to_numpy(float))
        values = np.union1d(a, b)
        gaps = np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)
        assert abs(r.distance - np.abs(gaps).max()) <= 0.01, name
        assert abs(r.unseen_share - ((b < a[0]) | (b > a[-1])).mean()) < 1e-9, name
        assert np.isclose(r.train_mean, a.mean()) and np.isclose(r.forecast_mean, b.mean()), name
