"""Whitening against numpy's own eigenvectors over small built embeddings."""

from __future__ import annotations

import numpy as np
import pytest

from txnrisk.llm.leading_eigenvectors import leading_eigenvectors
from txnrisk.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.1] + 50).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [], None), (902, [1.0] * 5 + [None], None), (903, [float("nan")] * 6, None),
           (904, [float("inf")] * 6, None), (905, [1.0, 2.0], None), (None, rows[7][1], "x")]
    found = whitened(spark.createDataFrame([*rows, *rows[:40], *odd], SCHEMA)).collect()
    assert len(found) == 4 * (300 + 40 + 1)

    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    deviations = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    sign = {r["component"]: np.sign(r["whitened"] * expected[0, r["component"] - 1]) for r in found if r["vec_id"] == 0}
    for r in found:
        i, k = 7 if r["vec_id"] is None else r["vec_id"], r["component"] - 1
        assert (r["n"], r["deviation"]) == (300, deviations[i])
        assert r["whitened"] * sign[k + 1] == pytest.approx(expected[i, k], abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum()) and r["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0
    along_one_line = spark.createDataFrame([(i, [float(i), 2.0 * i], "") for i in range(5)], SCHEMA)
    assert {r["component"] for r in whitened(along_one_line).collect()} == {1}


def test_deviation_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([(1, [1e12, 0.0], ""), (2, [0.0, 1e12], ""), (3, [0.0, 0.0], "")], SCHEMA)
    assert {r["deviation"] for r in whitened(rows).collect()} == {None}


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [7, 7, 7, 7, 7, 7], [9, 9, 9 - 1e-9, 2, 2, 1e-3], [4, 0, 0, 0, 0, 0]])
def test_leading_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = leading_eigenvectors((matrix + matrix.T) / 2, 4)
    expected = [v for v in values[:4] if v > 0]
    assert found == pytest.approx(expected, abs=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(expected)), abs=1e-12)
    assert matrix @ vectors.T == pytest.approx(vectors.T * found, abs=1e-12)
    assert len(leading_eigenvectors(np.diag([2.0, 2.0, 1.0]), 3)[0]) == 3
