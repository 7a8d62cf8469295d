"""Exact whitening, compared with ordinary numerical methods and known matrices."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest

from groundtime.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def vectors(count: int, size: int) -> list[list[float]]:
    draw = np.random.default_rng(3)
    return (draw.normal(size=(count, size)) * np.arange(1, size + 1)).astype(np.float32).tolist()


def test_rows_against_numpy(spark):
    sound = vectors(60, 5)
    rows = [*enumerate(sound), *enumerate(sound[:40]), (70, None), (71, [1.0, None, 0.0, 0.0, 0.0]), (72, [math.nan, 0.0, 0.0, 0.0, 0.0]),
            (73, [math.inf, 0.0, 0.0, 0.0, 0.0]), (74, []), (75, [1.0, 2.0])]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    steps = np.floor(np.array(sound) * 256).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (steps - steps.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(got) == 4 * 101 and {r.n for r in got} == {60}
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        if r.vec_id == 75:
            assert r.whitened is None and r.deviation is None
            continue
        assert r.whitened * signs[r.component] == pytest.approx(expected[r.vec_id, r.component - 1], abs=1e-9)
        assert r.deviation == int(((60 * steps[r.vec_id] - steps.sum(axis=0)) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(steps.T, bias=True)), rel=1e-9)
        assert r.identity_error < 1e-9


def test_flat_tables_have_fewer_components(spark):
    line = [(n, [float(n), 2.0 * n, 0.0]) for n in range(6)]
    assert {r.component for r in whitening.whitened_vectors(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    for rows in ([], [(1, None)], [(1, [0.5, 0.5])] * 3):
        assert whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_very_large_entries(spark):
    rows = [(n, [float(2**40 * n), float((-1) ** n), 1e30]) for n in range(5)]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 10 and got[0].identity_error < 1e-6


def test_products_are_exact():
    rows = np.random.default_rng(1).integers(-2**62, 2**62, (50, 3))
    whole = rows.astype(object)
    assert (whitening.exact_products(rows) == whole.T @ whole).all()


def test_polynomial_and_its_roots(spark):
    """A matrix with the eigenvalue 3 twice, 9 once and 0 once."""
    matrix = np.array([[5, 2, 2, 0], [2, 5, 2, 0], [2, 2, 5, 0], [0, 0, 0, 0]], object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -81, 63, -15, 1]
    roots = whitening.largest_roots(polynomial, 4)
    assert [round(r, 20) for r in roots] == [9, 3, 3]
    axes = np.array(whitening.components(matrix, roots), object)
    assert np.abs(axes @ axes.T - np.diag([Decimal(1)] * 3)).max() < Decimal("1e-20")
    assert np.abs(matrix @ axes.T - axes.T * np.array(roots, object)).max() < Decimal("1e-20")
