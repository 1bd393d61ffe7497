import math

import numpy as np
import pytest

from lodgestar.llm import whitening
from lodgestar.llm.contour_eigen import largest_eigenpairs

COLUMNS = "vec_id bigint, embedding array<float>"


def covariance_of(vectors):
    x = np.unique(np.floor(np.array(vectors, float) * 256), axis=0)
    return x, np.cov(x.T, bias=True)


def test_matches_plain_covariance(spark):
    rng = np.random.default_rng(3)
    spread = np.array([3, 2, 1.9, 1, .5, .1])
    vectors = (rng.standard_normal((300, 6)) * spread).astype(np.float32).tolist()
    odd = [None, [], [None, 1., 1., 1., 1., 1.], [math.nan, 1., 1., 1., 1., 1.], [1., 1., math.inf, 1., 1., 1.]]
    rows = list(enumerate(vectors + vectors[:1] * 200 + odd)) + [(None, vectors[1]), (3, vectors[3])]
    extra = spark.createDataFrame([(*r, 1, "a") for r in rows], COLUMNS + ", n int, component string")
    got = whitening.whiten(extra).collect()
    assert len(got) == 4 * 502
    x, covariance = covariance_of(vectors)
    values, directions = np.linalg.eigh(covariance)
    signs = {}
    for r in got:
        if r.vec_id is None or r.vec_id >= 300:
            continue
        row = np.floor(np.array(vectors[r.vec_id], float) * 256)
        apart = [int(len(x) * a - s) for a, s in zip(row, x.sum(axis=0))]
        assert (r.n, r.deviation) == (len(x), sum(a * a for a in apart))
        value = values[-r.component]
        plain = (row - x.mean(axis=0)) @ directions[:, -r.component] / math.sqrt(value)
        sign = signs.setdefault(r.component, math.copysign(1, plain * r.whitened))
        assert r.whitened == pytest.approx(sign * plain, abs=1e-9)
        assert r.explained == pytest.approx(value / np.trace(covariance), rel=1e-12)
        assert r.identity_error < 1e-12


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1., 2.]] * 3, 0), ([[1., 2.], [2., 4.], [3., 6.]], 1),
                                                 ([[1.], [2.]], 1), ([[0., 1.], [1., 0.], [0., 0.], [1., 1.]], 2)])
def test_few_directions(spark, vectors, components):
    got = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), COLUMNS)).collect()
    assert len(got) == components * len(vectors)
    assert all(r.identity_error < 1e-9 for r in got)


def test_eigenpairs_of_difficult_matrices():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 40, 130):
        base, _ = np.linalg.qr(rng.standard_normal((size, size)))
        for spectrum in (np.ones(size), np.arange(1, size + 1.), 2. ** -np.arange(size), 1 + 1e-7 * np.arange(size),
                         rng.random(size) ** 8, np.where(np.arange(size) < 3, 5., 1.)):
            matrix = base * spectrum @ base.T
            matrix = (matrix + matrix.T) / 2
            values, vectors = largest_eigenpairs(matrix, 4)
            assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=1e-10, atol=1e-13)
            assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * spectrum.max()
            assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
