"""Hard negatives against scoring all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpforest.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row int"


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def brute(rows):
    """All pairs of the usable rows, by place, so repeated rows count one by one."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, label) and usable(v) and math.hypot(*v) < 1e5]
    out = []
    for place, (anchor, a, label) in enumerate(rows):
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for at, (i, v, other) in enumerate(rows) if at != place)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near[:10], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Clusters, a vector that a third of all rows share, and odd rows."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 12))
    vectors = [centres[k % 6] * rng.uniform(0.1, 3) + rng.normal(size=12) * 0.2 for k in range(300)]
    listed = [(i, (centres[0] if i % 3 == 0 else v).astype(np.float32).tolist(), int(rng.integers(0, 4)))
              for i, v in enumerate(vectors)]
    flat = [0.25] * 12
    odd = [(1000, None, 1), (1005, flat, None), (None, flat, 1), (1010, [math.nan, *flat[1:]], 1), (1015, [math.inf], 1),
           (1020, [None, *flat[1:]], 1), (1025, [], 2), (1030, [0.0] * 12, 2), (1035, flat[:3], 3), (1040, [1e30] * 12, 3),
           (1045, [*flat, 9.0], 0), (1050, [-x for x in listed[0][1]], 9)]
    return [*listed, *odd, listed[10], listed[10]]


@pytest.mark.parametrize("part_rows, block", [(1024, 256), (40, 7)])
def test_hard_negatives_equal_all_pairs(spark, rows, monkeypatch, part_rows, block):
    monkeypatch.setattr(hn, "PART_ROWS", part_rows)
    monkeypatch.setattr(hn.Blocks.__init__, "__defaults__", (block,))
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in hn.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect())
    assert got == brute(rows) and got
    assert not hn.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).collect()
    assert not hn.mine_hard_negatives(vectors, F.lit(False)).collect()


def test_bounds_hold_every_score():
    rng = np.random.default_rng(3)
    values = np.floor(256 * rng.normal(size=(500, 6)) * rng.uniform(0, 40, (500, 1)))
    norms = np.linalg.norm(values, axis=1)
    angles = hn.angles_to(values, norms, hn.choose_references(values, 4)).astype(np.float32)
    vectors = hn.Vectors(np.arange(500), np.arange(500), np.arange(500) % 3, norms, angles, values)
    blocks = hn.Blocks(vectors, 9)
    least, most = blocks.score_bounds(vectors)
    scores = values @ blocks.vectors.values.T
    for b, (begin, end) in enumerate(zip(blocks.begin, blocks.end)):
        assert (least[:, b] <= scores[:, begin:end].min(axis=1)).all()
        assert (scores[:, begin:end].max(axis=1) <= most[:, b]).all()
    assert (most < scores.max()).any()
