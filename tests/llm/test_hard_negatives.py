"""Hard negatives against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridframe.llm import hard_negatives

ROWS = "vec_id long, embedding array<double>, label int, score string, `group` int"


def brute_force(rows, is_anchor, positives, negatives, low, high):
    kept = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            one = (label, [math.floor(x * 256) for x in v])
            kept[i] = min(kept.get(i, one), one)
    for anchor, (label, vector) in kept.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), i, l) for i, (l, v) in kept.items() if i != anchor and len(v) == len(vector))
        for p_score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and -low * p_score <= -100 * s[0] <= -high * p_score]
            for rank, (n_score, negative, _) in enumerate(fits[:negatives], 1):
                yield anchor, positive, rank, negative, -p_score, -n_score


@pytest.mark.parametrize("size, block_rows, group_anchors", [(20, 8192, 4096), (3, 50, 7)])
def test_equals_brute_force(spark, size, block_rows, group_anchors):
    rng = random.Random(size)
    centre = [rng.gauss(0, 1) for _ in range(size)]
    rows = [(i, [c + rng.gauss(0, 0.7) for c in centre], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[i % 4][1], i % 2) for i in range(40)] + rows[:5] + [(7, centre, 1), (None, centre, 1), (None, centre, 1)]
    rows += [(400, None, 1), (405, centre, None), (410, [math.nan, *centre[1:]], 1), (415, [None, *centre[1:]], 1), (420, [math.inf, *centre[1:]], 1)]
    rows += [(425, [0.0] * size, 1), (430, centre[:2], 1), (431, centre[:2], 1), (432, [x * 0.8 for x in centre[:2]], 2), (435, [-x for x in centre], 0)]
    rows += [(440, [x * 1e6 for x in centre], 1), (445, [], 1), (446, [], 1), (447, [], 2)]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], ROWS).repartition(5)
    got = hard_negatives.mine(df, F.col("vec_id") % 5 == 0, block_rows=block_rows, group_anchors=group_anchors).collect()
    want = sorted(brute_force(rows, lambda i: i % 5 == 0, 5, 3, 50, 95))
    assert len(want) > 100 and sorted(map(tuple, got)) == want


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], ROWS), F.col("vec_id") > 0).count() == 0
