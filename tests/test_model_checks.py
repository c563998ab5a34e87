import math

import pytest
from wattframe.operators.drift import distribution_drift


def plain_drift(known, live, number):
    """Both figures of one column by definition, over lists of its values."""
    if not known or not live:
        return None, None

    def share(values, holds):
        return sum(map(holds, values)) / len(values)

    if number:
        distance = max(abs(share(known, lambda v: v <= x) - share(live, lambda v: v <= x)) for x in {*known, *live})
        return distance, share(live, lambda v: not min(known) <= v <= max(known))
    distance = sum(abs(share(known, lambda v: v == x) - share(live, lambda v: v == x)) for x in {*known, *live}) / 2
    return distance, share(live, lambda v: v not in known)


def test_drift_equals_its_definition(spark):
    known = [(-1.5, "a"), (0.0, "a"), (-0.0, "b"), (2.0000001, "c"), (7.25, "c"), (1e9, "c")]
    live = [(2.0, "c"), (2.0, "d"), (-3.0, "a"), (1e12, "a")]
    sides = [spark.createDataFrame(rows, "n double, t string") for rows in (known, live)]
    got = {r["input"]: tuple(r)[1:] for r in distribution_drift(*sides, ("n",), ("t",)).collect()}
    assert got["n"] == pytest.approx(plain_drift([round(r[0], 6) for r in known], [r[0] for r in live], True))
    assert got["t"] == pytest.approx(plain_drift([r[1] for r in known], [r[1] for r in live], False))
    swapped = {r["input"]: r["distance"] for r in distribution_drift(*sides[::-1], ("n",), ("t",)).collect()}
    assert swapped == pytest.approx({c: v[0] for c, v in got.items()})
    empty = distribution_drift(sides[0], sides[1].limit(0), ("n",), ("t",)).collect()
    assert sorted(map(tuple, empty)) == [("n", None, None), ("t", None, None)]
