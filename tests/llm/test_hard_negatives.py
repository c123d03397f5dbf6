"""Hard negatives against a plain loop over all rows. All vectors are made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickscope.llm import hard_negatives
from tickscope.llm.hard_negatives import mine_hard_negatives, visit_order

SCHEMA = "vec_id long, label int, embedding array<float>, id long, cell int, rank int"


def brute_force(rows, is_anchor):
    usable = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows
              if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, lab) for i, lab, w in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(near[:5], 1)]
    return sorted(out)


def rows_of(kind, rng):
    centres = [[rng.gauss(0, .4) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(400):
        base = centres[rng.randrange(5)] if kind == "clustered" else [0.0] * 6
        spread = 0.0 if kind == "clustered" and i % 3 == 0 else .2
        rows.append((i, rng.randrange(4), [float(np.float32(x + rng.gauss(0, spread))) for x in base]))
    return rows + [(None, 1, [1.0] * 6), (1000, None, [1.0] * 6), (1001, 1, None), (1002, 1, [1.0, None] * 3),
                   (1003, 1, [math.nan] * 6), (1004, 1, [math.inf] * 6), (1010, 2, [.5, .25]), (1020, 3, []), (1030, 77, [.1] * 6)]


@pytest.mark.parametrize("kind", ["clustered", "even"])
def test_equals_a_loop_over_all_rows(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "SAMPLE_VALUES", 600)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 30)
    rows = rows_of(kind, random.Random(5))
    table = spark.createDataFrame([(*r, 7, 7, 7) for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_cells_come_by_falling_bound():
    first, second = np.array([.5, 3, -1]), np.array([2.0, -4, 2, 7])
    order = list(visit_order(first, second))
    assert len({(i, j) for _, i, j in order}) == 12
    assert [b for b, _, _ in order] == sorted((float(a + b) for a in first for b in second), reverse=True)


def test_without_usable_rows(spark):
    for rows in ([], [(1, 1, None, 0, 0, 0)], [(0, 1, [], 0, 0, 0), (0, 1, [], 0, 0, 0)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []
