"""Hard negatives against a search over all rows."""

import math
import random

import pytest

from crashwise.llm import hard_negatives
from crashwise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor int, slot string"


def mined(rows, anchors, positives=5, negatives=3):
    """All answers by comparing each anchor with every row."""
    def usable(rows):
        return [(r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in rows
                if r[0] is not None and r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]

    out = []
    for a, va, la in usable(anchors):
        scored = sorted((-sum(map(lambda x, y: x * y, va, v)), i, lab) for i, v, lab in usable(rows) if len(v) == len(va))
        for minus, p, _ in [s for s in scored if s[2] == la and s[1] != a][:positives]:
            fit = [s for s in scored if s[2] != la and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:negatives]
            out += [(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0, 2.0]) for _ in range(3)], i % 3) for i in range(300)]
    rows += [(300, None, 1), (301, [0.5, None, 1.0], 1), (302, [float("nan"), 1.0, 1.0], 1), (303, [1.0, 1.0, 1.0], None),
             (304, [], 0), (305, [1.0, 2.0], 0), (306, [0.9, 2.0], 1), (307, [1.0, 1.9], 0), (None, [1.0, 1.0, 1.0], 0),
             (7, [1.0, 1.0, 1.0], 2), (308, [0.0, 0.0, 0.0], 0)]
    return rows + rows[40:45]


def test_equals_search_over_all_rows(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 20)
    frame = spark.createDataFrame([(*r, 1, "x") for r in vectors], SCHEMA)
    asked = [r for r in vectors if r[0] is None or r[0] % 5 == 0]
    anchors = spark.createDataFrame([(*r, 1, "x") for r in asked], SCHEMA)
    found = sorted(tuple(r) for r in mine_hard_negatives(frame, anchors).collect())
    assert found == mined(vectors, asked)
    assert len({r[0] for r in found}) > 30


def test_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], 1, 1, "x")], SCHEMA)
    assert mine_hard_negatives(none, none).count() == 0
    assert mine_hard_negatives(some, some).count() == 0
    assert mine_hard_negatives(none, some).count() == 0
