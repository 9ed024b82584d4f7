"""The distributed exact quantile against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from opskpi.operators.quantile import exact_quantile


@pytest.mark.parametrize("accuracy", [10, 1000])
def test_exact_quantile_matches_numpy(spark, accuracy):
    rng = np.random.default_rng(11)
    rows = []
    rows += [("hot", float(v)) for v in rng.gamma(2.0, 15.0, 20_000)]            # one large group
    rows += [("ties", float(v)) for v in rng.integers(0, 5, 3_000)]              # few distinct values
    rows += [("one", 7.5), ("two", 1.0), ("two", 3.0), ("none", None)]
    rows += [(f"g{i}", float(v)) for i in range(30) for v in rng.normal(50, 10, rng.integers(3, 200))]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {
        r.k: (r.sample_size, r.p)
        for r in exact_quantile(df, ["k"], "v", 0.8, alias="p", accuracy=accuracy).collect()
    }
    groups: dict[str, list[float]] = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n, p = got[k]
        assert n == len(vals)
        assert p == pytest.approx(float(np.quantile(np.array(vals), 0.8)), rel=1e-12, abs=1e-12)
