"""Hard negatives against all scores computed directly. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id int, turn int, vector int"


def direct(rows, is_anchor):
    """Anchors, positives and negatives by plain integer products."""
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, *_ in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: int(a[:len(b)] @ b[:len(a)])
    found = set()
    for i, v, label in usable:
        if is_anchor(i):
            order = lambda of: sorted(((-score(v, w), j) for j, w, other in usable if of(j, other)))
            for p, positive in order(lambda j, other: other == label and j != i)[:5]:
                near = [(n, j) for n, j in order(lambda _, other: other != label) if 80 * -p <= 100 * -n <= 100 * -p]
                found |= {(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(near[:5], 1)}
    return found


def test_scores_are_exact():
    rng = np.random.default_rng(1)
    for top, width in ((1, 1), (300, 64), (10 ** 5, 130), (2 ** 27, 100)):
        one, two = (rng.integers(-top, top + 1, (n, width)) for n in (5, 7))
        held = [hard_negatives.Vectors(vectors(m), scale=1) for m in (one, two)]
        assert (hard_negatives.exact_scores(*held) == one @ two.T).all()
    with pytest.raises(ValueError):
        hard_negatives.exact_scores(*[hard_negatives.Vectors(vectors(np.array([[2.0 ** 40]])), scale=1)] * 2)


def vectors(matrix):
    import pyarrow as pa
    n = len(matrix)
    return pa.table({"id": list(range(n)), "label": [0] * n, "vector": pa.array(matrix.astype(float).tolist(), pa.list_(pa.float64()))})


@pytest.mark.parametrize("tile", [hard_negatives.TILE, 1])
def test_negatives_of_odd_rows(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 8))
    rows = [(i, (centres[i % 3] + rng.normal(size=8) * 0.6).tolist(), int(rng.integers(3)), 1, 2, 3) for i in range(300)]
    rows += [(i + 300, rows[i % 5][1], i % 3, 1, 2, 3) for i in range(90)]  # many equal vectors, so scores tie
    rows += [(400, None, 1, 1, 2, 3), (410, rows[0][1], None, 1, 2, 3), (420, [1.0, None], 1, 1, 2, 3), (430, [float("nan")], 1, 1, 2, 3),
             (440, [float("-inf")] * 8, 1, 1, 2, 3), (450, [], 1, 1, 2, 3), (460, [9.0, 9.0], 2, 1, 2, 3), (470, rows[1][1], 77, 1, 2, 3)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = list(map(tuple, hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    assert len(found) == len(set(found)) > 500 and set(found) == direct(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_negatives(frame.limit(0), F.lit(True)).count() == 0
