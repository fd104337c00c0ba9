"""Whitened vectors against the same figures computed with numpy over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cubestar.llm.whitening import whiten

RNG = np.random.default_rng(5)
BASE = RNG.normal(size=(60, 6)) @ RNG.normal(size=(6, 6))
VECTORS = [*BASE.tolist(), *[BASE[0].tolist()] * 50, BASE[1].tolist()]
ODD = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
SCHEMA = "vec_id long, embedding array<double>, x string, copies string"


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i if i != 3 else None, v, "clash", "clash") for i, v in enumerate([*VECTORS, *ODD])]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_equals_numpy(table, weigh_copies):
    x = np.floor(np.array(VECTORS) * 64).astype("i8") + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    rows = whiten(table, components=4, weigh_copies=weigh_copies).collect()
    assert len(rows) == 4 * len(VECTORS)
    found = np.full((len(VECTORS), 4), np.nan)
    for r in rows:
        i = 3 if r["vec_id"] is None else r["vec_id"]
        found[i, r["component"] - 1] = r["whitened"]
        assert r["n"] == n
        assert int(r["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
        assert r["identity_error"] < 1e-9
    # A component's values, turned back and scaled, lie along an eigenvector of the covariance.
    centred = x - sums / n
    axes = np.linalg.lstsq(centred, found * np.sqrt(values[:4]), rcond=None)[0]
    assert np.allclose(np.cov(fit.T, bias=True) @ axes, axes * values[:4], atol=1e-6 * values[0])
    assert np.allclose(np.linalg.norm(axes, axis=0), 1)


def test_components_without_variance_and_empty_tables(spark, table):
    flat = spark.createDataFrame([(i, [float(i), 2.0, 2.0 * i], "", "") for i in range(5)], SCHEMA)
    values = {(r["component"], r["whitened"] is None) for r in whiten(flat).collect()}
    assert values == {(1, False), (2, True), (3, True)}
    assert {r["whitened"] for r in whiten(flat.limit(1)).collect()} == {None}
    assert whiten(table.limit(0)).count() == 0


def test_far_apart_vectors_stay_exact(spark):
    far = spark.createDataFrame([(0, [1e9, 0.0], "", ""), (1, [-1e9, 1.0], "", ""), (2, [3.0, 5.0], "", "")], SCHEMA)
    x = [[64 * 10**9 + 10**6, 10**6], [-64 * 10**9 + 10**6, 10**6 + 64], [10**6 + 192, 10**6 + 320]]
    sums = [sum(c) for c in zip(*x)]
    for r in whiten(far).collect():
        assert int(r["deviation"]) == sum((3 * a - s) ** 2 for a, s in zip(x[r["vec_id"]], sums))
