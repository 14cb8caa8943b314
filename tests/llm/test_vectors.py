"""Vector links and components against all pairs compared directly."""

import numpy as np
import pytest

from staycost.llm.cap_filters import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id long"


@pytest.mark.parametrize("fall", [0, 1])
def test_links_equal_all_pairs(spark, fall):
    """With ``fall`` most of a vector's length lies in its first dimensions."""
    draw = np.random.default_rng(1)
    centers = draw.standard_normal((12, 64)) / np.arange(1, 65) ** fall
    centers *= 8 / np.linalg.norm(centers, axis=1, keepdims=True) if fall else 1
    vectors = [centers[k % 12] + 0.09 * draw.standard_normal(64) for k in range(240)]
    rows = [(k, [float(np.float32(x)) for x in vector], k % 12 % 3, 1) for k, vector in enumerate(vectors)]
    rows += [(300 + k, rows[0][1], rows[0][2], 1) for k in range(3)]  # equal vectors
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [None] * 64]
    rows += [(400 + k, vector, 0, 1) for k, vector in enumerate(odd)] + [(500, rows[0][1], None, 1)]
    good = [row for row in rows if row[0] < 400]
    units = np.array([row[1] for row in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([row[2] for row in good])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(good), dtype=bool)
    roots = np.arange(len(good))
    for _ in range(len(good)):
        roots = np.minimum(roots, np.where(near, roots, len(good)).min(axis=1))
    want = {row[0]: (0, row[0]) for row in rows}
    want |= {row[0]: (int(near[k].sum()), good[roots[k]][0]) for k, row in enumerate(good)}
    table = spark.createDataFrame(rows, SCHEMA)
    found = similar_vectors(table, "vec_id", "embedding", "label").collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == want
    assert near.any() and similar_vectors(table.where("false"), "vec_id", "embedding", "label").count() == 0
