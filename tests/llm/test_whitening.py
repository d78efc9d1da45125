"""Whitening: eigenpairs against numpy's, whitened rows against a plain computation."""

import math

import numpy as np
import pytest

from crumbline.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string"


def spectra():
    """Symmetric matrices with spread, equal and missing eigenvalues."""
    chance = np.random.default_rng(1)
    basis = np.linalg.qr(chance.standard_normal((40, 40)))[0]
    yield np.cov((chance.standard_normal((300, 40)) * np.geomspace(1, 1e-3, 40)).T)
    yield (basis * np.repeat([4.0, 3.0, 3.0, 1.0], 10)) @ basis.T
    yield np.cov(chance.standard_normal((10, 40)).T)
    yield np.diag([5.0] * 3 + [1.0] * 30 + [0.0] * 7)
    yield np.array([[2.5]])


@pytest.mark.parametrize("matrix", list(spectra()))
def test_leading_eigenpairs(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][:32]
    assert len(values) == np.sum(expected > 1e-12 * expected[0])
    assert np.allclose(values, expected[:len(values)], rtol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_matrix_without_variance_has_no_components():
    assert len(whitening.leading_eigenpairs(np.zeros((3, 3)), 32)[0]) == 0


def odd_vectors(spark, count=300, size=5):
    """Correlated vectors, with repeated rows, equal ids, and rows that have to be left out."""
    chance = np.random.default_rng(2)
    points = chance.standard_normal((count, size)) @ chance.standard_normal((size, size)) / 4
    rows = [(k, [float(x) for x in point], k % 3, "own") for k, point in enumerate(points)]
    rows += [rows[0], (1, rows[2][1], None, "x"), (None, rows[3][1], None, None)]
    bad = [None, [], [None] * size, [math.nan] * size, [1.0] * (size - 1) + [math.inf], [1.0] * (size + 1)]
    return spark.createDataFrame(rows + [(900 + k, v, 0, "x") for k, v in enumerate(bad)], SCHEMA).repartition(5), rows


def test_query_equals_plain_whitening(spark, tmp_path):
    vectors, rows = odd_vectors(spark)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.embedding_components(spark, str(tmp_path)).collect()
    whole = np.floor(64 * np.array([row[1] for row in rows], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    n, totals = len(whole), whole.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    expected = (whole - totals / n) @ basis / np.sqrt(values)
    assert len(found) == n * whole.shape[1]
    by_id = {}
    for row in found:
        by_id.setdefault(row.vec_id, {}).setdefault(row.component, []).append(row)
    for place, (vec_id, *_) in enumerate(rows[5:], 5):
        for component in range(1, 6):
            near = [abs(abs(row.whitened) - abs(expected[place, component - 1])) for row in by_id[vec_id][component]]
            assert min(near) < 1e-6
            row = by_id[vec_id][component][int(np.argmin(near))]
            assert (row.n, row.deviation) == (n, int(((n * whole[place] - totals) ** 2).sum()))
            assert math.isclose(row.explained, values[component - 1] / values.sum(), rel_tol=1e-9)
    assert {row.identity_error for row in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


def test_equal_vectors_and_empty_tables_have_no_components(spark, tmp_path):
    vectors, _ = odd_vectors(spark)
    assert whitening.fit(whitening.usable(vectors.where("vec_id = 5").unionAll(vectors.where("vec_id = 5")))) is None
    vectors.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_components(spark, str(tmp_path)).count() == 0
