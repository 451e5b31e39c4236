"""Whitened embeddings against exact sums and numpy."""

import math

import numpy as np
import pytest

from tidewatch.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    own = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.1
    own[100:200] = own[0]  # a third are copies
    return [[float(np.float32(c)) for c in row] for row in own]


def test_components(spark, vectors):
    odd = [None, [], [None] * 12, [math.nan] * 12, [1.0] * 11 + [math.inf], [0.5] * 3, [1e30] * 12]
    rows = [(k, v, "x") for k, v in enumerate([*vectors, *odd])]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("vec_id", "component").collect()
    assert len(found) == 8 * len(vectors)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in vectors], dtype=object)
    apart = len(x) * x - x.sum(axis=0)
    covariance = (apart.T @ apart).astype(float) / len(x) ** 3
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (apart / len(x)).astype(float) @ axes / np.sqrt(values)
    got = np.array([r["whitened"] for r in found]).reshape(-1, 8)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [r["deviation"] for r in found[::8]] == (apart * apart).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in found[:8]], values / np.trace(covariance))
    assert {r["n"] for r in found} == {len(vectors)} and len({r["identity_error"] for r in found}) == 1
    assert found[0]["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    rows = spark.createDataFrame([(k, [float(k), 2.0], "x") for k in range(4)] + [(1, [1.0, 2.0], "x")], SCHEMA)
    found = whiten(rows).collect()
    assert len(found) == 10
    assert all((r["whitened"] is None) == (r["component"] == 2) for r in found)
    same = whiten(rows.where("vec_id = 1")).first()
    assert (same["whitened"], same["deviation"], same["explained"]) == (None, 0, 0)


def test_large_entries(spark):
    deviation = lambda most: {r["deviation"] for r in whiten(
        spark.createDataFrame([(1, [most, 0.0], "x"), (2, [-most, 1.0], "x")], SCHEMA)).collect()}
    assert deviation(3e5) == {(2 * 300_000 * 1024) ** 2 + 1024 ** 2}
    assert deviation(3e8) == {None}  # more than a long holds


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0
