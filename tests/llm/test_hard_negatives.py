"""Hard negatives against plain Python."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hammerline.llm.hard_negatives import hard_negatives, inner_products


@given(st.integers(0, 10**9), st.integers(0, 9), st.integers(0, 40), st.sampled_from([1, 300, 10**6, 10**9, 10**30]))
@settings(max_examples=150, deadline=None)
def test_products_are_exact(seed, width, count, largest):
    rng = np.random.default_rng(seed)
    draw = lambda n: np.floor(rng.uniform(-1, 1, (n, width)) * largest)
    anchors, rows = draw(3), draw(count)
    want = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in rows] for a in anchors]
    limit = 2**63 - 1
    assert inner_products(anchors, rows).tolist() == [[max(-limit, min(limit, x)) for x in line] for line in want]


def plain(rows, positives, negatives):
    whole = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole.setdefault(key, []).append((label, [math.floor(256 * x) for x in vector]))
    out = []
    for key in (k for k in whole if k % 4 == 0):
        label, own = min(whole[key])
        scored = sorted((-sum(a * b for a, b in zip(own, v)), k, l == label) for k in whole if k != key for l, v in whole[k])
        for score, positive, _ in [x for x in scored if x[2]][:positives]:
            fitting = [x for x in scored if not x[2] and 30 * -score <= 100 * -x[0] <= 90 * -score][:negatives]
            out += [(key, positive, rank + 1, k, -score, -s) for rank, (s, k, _) in enumerate(fitting)]
    return sorted(out)


def test_small_table_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(k, int(rng.integers(3)), rng.uniform(0, 1, 6).tolist()) for k in range(90)]
    rows += [(k + 100, 1, rows[8][2]) for k in range(20)]  # ties
    rows += [(200, None, [1.0] * 6), (201, 1, None), (None, 1, [1.0] * 6), (204, 2, [1.0, None]), (208, 2, [float("nan")] * 6)]
    rows += [(212, 0, []), (216, 1, [0.5, 0.25]), (217, 2, [1e300] * 6), rows[10], rows[12]]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    table = table.withColumns({name: F.lit("x") for name in ("id", "part", "share", "vector", "score", "wanted")})
    # The huge vector's scores lie beyond 64 bits and count as the largest number.
    found = sorted(map(tuple, hard_negatives(table.where("vec_id <> 217 OR vec_id IS NULL"), F.col("vec_id") % 4 == 0, 3, 4).collect()))
    assert found == plain([row for row in rows if row[0] != 217], 3, 4)
    assert hard_negatives(table, F.col("vec_id") % 4 == 0, 3, 4).count() > 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
