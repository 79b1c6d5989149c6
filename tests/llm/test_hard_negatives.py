"""Hard negatives against scoring all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import hard_negatives


def all_pairs(rows):
    """What the search returns, from every score; ``rows`` are unique and whole."""
    result = []
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for anchor in rows:
        if anchor[0] % 5:
            continue
        order = sorted((-score(anchor, r), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for p, positive, label in [x for x in order if x[2] == anchor[1]][:5]:
            good = [x for x in order if x[2] != anchor[1] and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            result += [(anchor[0], positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(good, 1)]
    return sorted(result)


SCHEMA = "vec_id long, label int, vector array<long>"


def test_equals_all_pairs(spark):
    rng = np.random.RandomState(4)
    # Tight groups, so that the trees have several levels, and many ties.
    centres = rng.randint(-40, 40, (12, 6))
    vectors = centres[rng.randint(0, 12, 900)] + rng.randint(-2, 3, (900, 6)) * rng.choice([1, 9], (900, 1))
    rows = [(i, int(rng.randint(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900 + i, 1, [7, 7, 7]) for i in range(200)] + [(2000, 9, []), (2001, 1, [0] * 6)]
    odd = [(None, 1, [1]), (3000, None, [1]), (3005, 1, None), (3010, 1, [1, None]), rows[5], rows[5]]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit(1))
    found = sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()))
    assert found == all_pairs([(i, l, v + [0] * (6 - len(v))) for i, l, v in rows])


def test_tree_skips_what_is_out_of_range():
    rng = np.random.RandomState(1)
    vectors = (rng.randint(-1000, 1000, (40, 1, 8)) + rng.randint(-3, 4, (40, 100, 8))).reshape(-1, 8).astype(float)
    norm = float((vectors**2).sum(axis=1).max())
    tree = hard_negatives.cover_tree(np.arange(4000), np.zeros(4000, dtype=int), vectors, norm)
    assert sorted(np.concatenate([node.rows for node in tree.nodes])) == list(range(4000))
    bounds = np.array([[-(1 << 60)]]), np.array([[1 << 60]])
    search = hard_negatives.Search(np.array([-1]), np.array([0]), vectors[:1], *bounds, 5, True)
    scored = []
    verify = search.verify
    search.verify = lambda tree, rows, anchors: (scored.append(len(rows)), verify(tree, rows, anchors))
    search.visit(tree)
    assert sorted(search.score)[::-1] == sorted(vectors @ vectors[0])[::-1][:5]
    assert sum(scored) < 1500


def test_empty_table_and_too_long_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        hard_negatives.hard_negatives(spark.createDataFrame([(1, 1, [1 << 40])], SCHEMA), F.lit(True))
