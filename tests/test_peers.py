"""Sliced ranks and medians against a brute-force computation."""

from __future__ import annotations

import random
import statistics

import pytest

from ledgerlens.operators import peers


def _rows():
    rng = random.Random(7)
    rows = []
    for group, size in (("A", 301), ("B", 2), ("C", 1), ("D", 40)):
        for i in range(size):
            value = None if i % 17 == 5 else float(rng.choice([0.0, 0.5, 1.0]) if group == "D" else rng.randint(-50, 50))
            rows.append((group, i, value))
    return rows


@pytest.mark.parametrize("slices", [1, 4, 32])
def test_ranks_and_medians_match_brute_force(spark, slices):
    rows = _rows()
    df = spark.createDataFrame(rows, "G string, ID int, V double")
    ranks = {
        (r["G"], r["ID"]): r["P"]
        for r in peers.percent_rank_in_groups(df, ("G",), "V", "P", slices).collect()
    }
    medians = {r["G"]: r["M"] for r in peers.exact_median(df, ("G",), "V", "M", slices).collect()}
    by_group = {}
    for g, i, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append((i, v))
    assert set(medians) == set(by_group)
    for g, items in by_group.items():
        values = [v for _, v in items]
        assert medians[g] == pytest.approx(statistics.median(values))
        n = len(values)
        for i, v in items:
            smaller = sum(1 for w in values if w < v)
            expected = 0.0 if n == 1 else smaller / (n - 1)
            assert ranks[(g, i)] == pytest.approx(expected)
    assert len(ranks) == sum(len(v) for v in by_group.values())
