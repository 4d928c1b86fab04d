"""Whitened vectors against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from daytally.llm.whitening import principal_components, squared_deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("spectrum", [[5.0, 3.0, 2.0, 1.0, 0.5, 0.1], [4.0, 4.0, 4.0, 1.0, 1.0, 0.0], [0.0] * 6, [7.0]])
def test_components_are_orthogonal_eigenvectors(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum))))
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = principal_components(matrix, min(4, len(spectrum)))
    count = len(values)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:count], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_deviations_are_exact_beyond_64_bits():
    rows = [[3, -4], [2**40 + 1, -(2**41) - 3]]
    assert [int(d) for d in squared_deviations(np.array(rows))] == [sum(x * x for x in row) for row in rows]


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((60, 5)) * [1, 2, 3, 4, 5]).astype(np.float32)
    good[7] = good[8]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(good)]
    rows += [(None, good[0].tolist(), None), (101, None, None), (102, [], None), (103, [1.0, None, 1.0, 1.0, 1.0], None),
             (104, [float("nan")] * 5, None), (105, [float("inf")] * 5, None), (106, [1.0, 2.0], None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components=3).collect()

    x = np.floor(1024 * np.vstack([good, good[:1]]).astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = {(r.vec_id, r.component): r for r in found}
    assert len(found) == 61 * 3 and {r.n for r in found} == {61}
    for c in (1, 2, 3):
        column = np.array([got[i, c].whitened for i in [*range(60), None]])
        assert min(np.abs(column - want[:, c - 1]).max(), np.abs(column + want[:, c - 1]).max()) < 1e-10
        assert got[0, c].explained == pytest.approx(values[::-1][c - 1] / values.sum())
    for i in range(60):
        assert int(got[i, 1].deviation) == sum((61 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(axis=0), strict=True))
    assert found[0].identity_error < 1e-10


def test_vectors_without_variance_and_empty_tables(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).collect()
    assert [(r.component, r.whitened, r.explained, r.identity_error) for r in same] == [(1, None, 0.0, None), (2, None, 0.0, None)] * 2
    for rows in ([], [(1, None, "")], [(1, [None], "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
