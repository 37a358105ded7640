"""Hard negatives against brute force, with ties, repeated rows, nulls and vectors of different length."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.llm import hard_negatives as mining

FIELDS = "vec_id long, embedding array<float>, label int, row string"


@pytest.mark.parametrize("largest", [1, 300, 70_000, 1 << 24])
def test_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    one, two = (rng.integers(-largest, largest + 1, (n, 1100)) for n in (4, 9))
    one[0], two[0] = largest, -largest
    primes = mining.primes_for(largest, 1100)
    assert (mining.exact_scores(mining.residues(one, primes), mining.residues(two, primes), primes) == one @ two.T).all()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 6 - i % 2) / 4).tolist(), i % 3, "x") for i in range(90)]
    rows += [rows[5], rows[10], (91, None, 1, "x"), (92, [1.0, None], 1, "x"), (93, [math.nan], 1, "x"), (94, [math.inf], 1, "x"), (95, [1.0], None, "x"),
             (None, [1.0], 1, "x"), (96, [], 2, "x")]
    whole = [(i, label, np.pad([math.floor(256 * x) for x in v], (0, 6 - len(v)))) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for k, (anchor, label, vector) in enumerate(whole):
        if anchor % 10:
            continue
        score = [int(vector @ v) for _, _, v in whole]
        alike = sorted((-score[j], i) for j, (i, other, _) in enumerate(whole) if j != k and other == label)[:5]
        for positive, positive_id in alike:
            near = sorted((-score[j], i) for j, (i, other, _) in enumerate(whole) if other != label and -30 * positive <= 100 * score[j] <= -90 * positive)
            expected += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(near[:10], 1)]
    found = mining.hard_negatives(spark.createDataFrame(rows, FIELDS), F.col("id") % 10 == 0)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert mining.hard_negatives(spark.createDataFrame([], FIELDS), F.lit(True)).count() == 0
