"""Exact percentiles and ranks against sorting, on few values, one value and a wide range."""

from __future__ import annotations

import random
from bisect import bisect_left

import numpy as np
import pytest

from txnlens.operators import ranking


@pytest.mark.parametrize("values", [[5], [3, 3, 3, 9], [], [-(2**62), 0, 7, 2**62], [random.Random(1).randint(-10**12, 10**12) for _ in range(4000)]])
def test_percentiles_and_ranks(spark, values):
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint")
    levels = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = ranking.exact_percentiles(rows, "v", levels)
    assert got == ([None] * 5 if not values else pytest.approx([float(np.percentile(np.array(values, dtype=float), 100 * p)) for p in levels]))
    below = {r["v"]: r["below"] for r in ranking.rows_below(rows.where("v is not null"), "v", blocks=7).collect()}
    assert below == {v: bisect_left(sorted(values), v) for v in values}
