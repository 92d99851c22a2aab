import numpy as np
import pytest
from pyspark.sql import functions as F

from ironbook.llm.hard_negatives import exact_products, mine

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, vector int"


def vectors(spark, rows):
    """Rows of (vec_id, embedding, label), with further columns named like those of the operator."""
    return spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA)


def plain(rows, every):
    """All scores of each anchor in order, and the first that fit."""
    known = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
        known[i] = min(known.get(i, row), row)
    out = []
    for anchor in (i for i in known if i % every == 0):
        label, vector = known[anchor]
        scored = sorted((-sum(x * y for x, y in zip(v, vector)), i, other) for i, (other, v) in known.items()
                        if i != anchor and len(v) == len(vector))
        for top, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and -80 * top <= -100 * s <= -100 * top][:5]
            out += [(anchor, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("length", [0, 1, 64, 65, 700])
@pytest.mark.parametrize("largest", [1, 300, 100_000])
def test_products_are_exact(length, largest):
    rng = np.random.default_rng(length)
    a, b = (rng.integers(-largest, largest + 1, (n, length)).astype(np.int32) for n in (7, 9))
    a[0], b[0], b[1] = largest, -largest, largest
    assert (exact_products(a, b) == a.astype(np.int64) @ b.astype(np.int64).T).all()


def test_negatives_equal_a_search_of_all_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 8))
    rows = [(i, [float(x) for x in np.round(centres[i % 4] + rng.normal(size=8) / 2, 1)], int(rng.integers(0, 3))) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(60)]
    got = mine(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 10)


def test_odd_rows(spark):
    near, far = [1.0, 0.0], [0.95, 0.1]
    rows = [(0, near, 1), (1, near, 1), (2, far, 2), (3, far, 2), (4, far, None), (5, None, 2), (None, far, 2), (6, [1.0, None], 2),
            (7, [float("nan"), 1.0], 2), (8, [float("inf"), 1.0], 2), (9, [1.0, 0.0, 0.0], 2), (11, [], 1), (3, far, 2), (2, near, 3), (0, near, 1),
            (12, [0.0, 0.0], 1), (13, [-1.0, -1.0], 2)]
    got = mine(vectors(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 10)
    beyond = vectors(spark, [*rows, (14, [1e30, 0.0], 2)])
    assert sorted(tuple(r) for r in mine(beyond, F.col("vec_id") % 10 == 0).collect()) == plain(rows, 10)
    assert mine(vectors(spark, rows), F.lit(False)).collect() == []
    assert mine(vectors(spark, rows).limit(0), F.lit(True)).collect() == []
