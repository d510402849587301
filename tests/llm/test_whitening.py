"""Whitening against numpy on small made-up vectors."""

import numpy as np
import pytest

from retail_ledger.llm.whitening import whiten

KIND = "vec_id long, embedding array<float>, whitened string"


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(9000, 6)) @ rng.normal(size=(6, 6)) + 3000).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)]
    odd = [(9000, None, None), (9001, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (9002, [float("nan")] * 6, None), (9003, [float("-inf")] * 6, None)]
    frame = spark.createDataFrame(rows + odd, KIND).repartition(7)
    found, learned = whiten(frame, components=4)
    found = {r.vec_id: r.whitened for r in found.collect()}
    assert sorted(found) == list(range(9000)) and learned.n == 9000
    centred = data.astype(float) - data.astype(float).mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 9000)
    expected = centred @ (vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    z = np.array([found[i] for i in range(9000)])
    assert np.allclose(np.abs(z), np.abs(expected), atol=1e-6)
    assert np.allclose(z.T @ z / 9000, np.eye(4), atol=1e-9) and learned.error < 1e-9
    assert np.allclose(learned.explained, (values[::-1] / values.sum())[:4])


@pytest.mark.parametrize(("vectors", "width"), [([], None), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [1.0, 4.0], [1.0, 4.0]], 1)])
def test_vectors_without_variance(spark, vectors, width):
    found, learned = whiten(spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], KIND))
    rows = found.collect()
    assert len(rows) == len(vectors) == learned.n
    assert all(len(r.whitened) == width for r in rows)
