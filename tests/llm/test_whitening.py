import numpy as np
import pytest

from voltframe.llm.whitening import fit, leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened int"


def test_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) + 1e5
    x[200:300] = x[200]
    rows = [(i, row.tolist()) for i, row in enumerate(x)]
    odd = [(900, None), (901, [None, *x[0, 1:].tolist()]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    model = fit(vectors)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert model.rows == 400 and model.identity_error < 1e-9
    assert model.variances == pytest.approx(values, rel=1e-9) and model.total_variance == pytest.approx(np.trace(centred.T @ centred) / 400)
    got = {r.vec_id: r.whitened for r in whiten(vectors, model).collect()}
    assert sorted(got) == list(range(400))
    expected = centred @ directions / np.sqrt(values)
    found = np.array([got[i] for i in range(400)])
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-6


def test_few_rows_and_directions(spark):
    assert fit(spark.createDataFrame([(1, None, 0)], SCHEMA)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whiten(same, fit(same)).collect()] == [[], []]
    line = spark.createDataFrame([(1, [0.0, 0.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert sorted(r.whitened[0] for r in whiten(line, fit(line)).collect()) == pytest.approx([-1, 1])


@pytest.mark.parametrize("falling", [1.0, 0.9])
def test_many_dimensions_need_restarts(falling):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((900, 250)) * falling ** np.arange(250)
    matrix = x.T @ x / len(x)
    values, vectors = leading_eigenvectors(lambda z: matrix @ z, 250, 8)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:8], rel=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]
