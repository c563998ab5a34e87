import numpy as np
import pytest

from wattframe.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
NAMES = ["low", "p25", "p50", "p75", "high"]


def test_quantiles_match_numpy_with_ties_a_hot_value_and_an_all_null_group(spark):
    rng = np.random.default_rng(7)
    groups = {
        "continuous": rng.normal(0, 30, 5000),
        "hot value": np.concatenate([np.zeros(4000), rng.exponential(5, 1000)]),
        "ties": rng.integers(-3, 4, 3000),
        "wide": np.concatenate([10.0 ** rng.uniform(-300, 300, 999), -(10.0 ** rng.uniform(-300, 300, 1000))]),
        "close": 1000 + rng.normal(0, 1e-9, 501),
        "one": [3.0],
        None: [1.0, 2.0],
    }
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("empty", None), ("one", None)]
    table = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(table, ["g"], "v", PROBS, NAMES).collect()}
    assert set(got) == {*groups, "empty"}
    for g, values in groups.items():
        for q, name in zip(PROBS, NAMES):
            assert got[g][name] == pytest.approx(float(np.quantile(values, q)), rel=1e-9), (g, name)
    assert all(got["empty"][name] is None for name in NAMES)


def test_infinities_and_nan_come_last(spark):
    rows = [(float("-inf"),), (1.0,), (2.0,), (float("inf"),), (float("nan"),)]
    table = spark.createDataFrame(rows, "v double").selectExpr("'a' as g", "v")
    row = exact_quantiles(table, ["g"], "v", PROBS, NAMES).first()
    assert (row.low, row.p25, row.p50, row.p75) == (float("-inf"), 1.0, 2.0, float("inf")) and np.isnan(row.high)
