"""Whitening against a plain computation with exact fractions."""

import math
import random

import numpy as np
import pytest

from vigil.llm import whitening


@pytest.mark.parametrize("top", [1, 300, 1 << 45])
def test_cross_products_are_exact(top):
    rng = random.Random(top)
    rows = [[rng.randrange(-top, top) for _ in range(5)] for _ in range(131)]
    sums, products = whitening.cross_products(np.array(rows, dtype=np.int64))
    assert list(sums) == [sum(r[i] for r in rows) for i in range(5)]
    assert [[int(v) for v in r] for r in products] == [[sum(r[i] * r[j] for r in rows) for j in range(5)] for i in range(5)]


def written(spark, tmp_path, rows, schema="vec_id long, embedding array<float>, whitened string"):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    return whitening.whitened_embeddings(spark, str(tmp_path))


def test_components_of_odd_vectors(spark, tmp_path):
    rng = random.Random(3)
    good = [[rng.gauss(0, 0.1 * (d + 1)) for d in range(4)] for _ in range(60)]
    good += [good[0]] * 20
    odd = [None, [], [0.1, None, 0.2, 0.3], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [0.5, 0.5], [1e38, 0.0, 0.0, 0.0]]
    got = written(spark, tmp_path, [(i, v, "own") for i, v in enumerate([*good, *odd])]).collect()
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in good], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.astype(float).T, bias=True)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert sorted((r.vec_id, r.component) for r in got) == [(i, k) for i in range(n) for k in range(1, 5)]
    place = np.zeros((n, 4))
    for r in got:
        assert r.n == n and r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums, strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        place[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(np.cov(place.T, bias=True), np.eye(4), atol=1e-9)
    back = np.linalg.lstsq(place, (x - sums / n).astype(float), rcond=None)[0]
    assert np.allclose(back @ back.T, np.diag(values), rtol=1e-6, atol=1e-6)


def test_nothing_varies_or_nothing_is_there(spark, tmp_path):
    assert written(spark, tmp_path / "equal", [(i, [0.5, 0.25], "") for i in range(5)]).count() == 0
    assert written(spark, tmp_path / "empty", []).count() == 0
    flat = written(spark, tmp_path / "flat", [(i, [0.5, i / 8], "") for i in range(5)])
    assert {r.component for r in flat.collect()} == {1}
