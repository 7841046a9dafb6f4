"""Whitened vectors against a plain computation. All vectors are made up for
the tests."""

from __future__ import annotations

import math

import numpy as np

from paylens.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, grid string"


def made_up_vectors():
    """Distinct vectors, a third of all rows equal, and unusable ones."""
    random = np.random.default_rng(5)
    mixed = random.normal(size=(120, 6)) @ random.normal(size=(6, 6))
    vectors = [row.tolist() for row in mixed] + [[0.5] * 6] * 60
    rows = [(place, vector, "x") for place, vector in enumerate(vectors)]
    odd = [None, [], [1.0, None] + [0.0] * 4, [math.nan] * 6,
           [math.inf] + [0.0] * 5, [1.0]]
    return vectors, rows + [(1000 + place, vector, None)
                            for place, vector in enumerate(odd)]


def collect(frame):
    return {(row.vec_id, row.component): row for row in frame.collect()}


def test_components_equal_a_plain_computation(spark):
    vectors, rows = made_up_vectors()
    found = collect(whitened_components(spark.createDataFrame(rows, SCHEMA)))
    grid = np.floor(64 * np.array(vectors, np.float32).astype(float)
                    ).astype(np.int64) + 1_000_000
    n, sums = len(grid), grid.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    whitened = (grid - grid.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(found) == n * 6
    for place in range(n):
        for component in range(1, 7):
            row = found[place, component]
            assert row.n == n
            assert row.deviation == sum(
                (n * int(x) - int(s)) ** 2 for x, s in zip(grid[place], sums))
            assert abs(abs(row.whitened)
                       - abs(whitened[place, -component])) < 1e-7
            assert abs(row.explained - values[-component] / values.sum()) < 1e-9
    errors = {row.identity_error for row in found.values()}
    assert len(errors) == 1 and errors.pop() < 1e-9


def test_equal_vectors_can_count_once(spark):
    vectors, rows = made_up_vectors()
    found = collect(whitened_components(
        spark.createDataFrame(rows, SCHEMA), max_components=2,
        weigh_copies=False))
    assert len(found) == 2 * len(vectors)
    distinct = [found[place, 1].whitened for place in range(121)]
    assert found[0, 1].n == 121
    assert abs(np.mean(distinct)) < 1e-9
    assert abs(np.var(distinct) - 1) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in [], [(1, None, None)], [(1, [2.0, 3.0], None)] * 3:
        found = whitened_components(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0
        assert found.columns == ["vec_id", "component", "n", "deviation",
                                 "whitened", "explained", "identity_error"]
