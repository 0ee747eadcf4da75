"""Whitened vectors against a covariance worked out in whole numbers, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fleetspark.llm.whitening import whitened

SCHEMA = "vec_id long, vector array<long>, n string"


def table(spark, vectors, first=0):
    rows = [(first + k, None if v is None else [int(x) for x in v], "other") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("constant", [False, True])
def test_equal_to_the_covariance_of_all_vectors(spark, constant):
    chance = np.random.default_rng(1)
    spread = np.array([900, 400, 200, 90, 40, 15, 4, 1])
    mixed = np.linalg.qr(chance.standard_normal((8, 8)))[0]
    vectors = np.round(chance.standard_normal((500, 8)) * spread @ mixed).astype(np.int64) + 1_000_000
    if constant:
        vectors[:, 3], vectors[:, 5] = 7, vectors[:, 4]
    vectors = np.concatenate([vectors, vectors[:5]])
    odd = table(spark, [None, [], [1, 2, 3]], 900)
    found = whitened(table(spark, vectors).union(odd), components=5).collect()
    n, sums = len(vectors), vectors.sum(axis=0)
    centred = n * vectors - sums
    values, directions = np.linalg.eigh(centred.T @ centred / n**3)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 5 * n and {row.n for row in found} == {n}
    got = np.zeros((n, 5))
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.deviation == int((centred[row.vec_id] ** 2).sum())
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    expected = centred / n @ directions[:, :5] / np.sqrt(values[:5])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-8


def test_fewer_directions_than_components(spark):
    line = [[5 * k, 10 * k, 0] for k in range(20)]
    assert {row.component for row in whitened(table(spark, line)).collect()} == {1}
    assert whitened(table(spark, [[3, 4]] * 6)).count() == 0
    assert whitened(table(spark, [[3, 4]])).count() == 0
    assert whitened(table(spark, [None, []])).count() == 0


def test_deviation_past_64_bits_on_the_way(spark):
    far = [[2_000_000_000, 0], [0, 0]]
    assert {row.deviation for row in whitened(table(spark, far)).collect()} == {4 * 10**18}
