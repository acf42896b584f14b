import numpy as np
import pytest

from tableshift.llm.whitening import count_above, fit_whitening, identity_error, leading_eigenpairs, whiten

EXCHANGE = np.array([[0.0, 2.0], [2.0, 0.0]])  # no usable pivot on its diagonal


@pytest.mark.parametrize(
    "matrix",
    [np.eye(6) * 3, np.zeros((4, 4)), EXCHANGE, np.kron(np.eye(3), EXCHANGE), np.diag([5, 5, 5, 2, 2, 1.0]), np.ones((8, 8)),
     np.cov(np.random.default_rng(2).normal(size=(30, 90)))],
    ids=["equal", "zero", "exchange", "pairs", "repeated", "rank-one", "random"],
)
def test_eigenpairs_of_any_symmetric_matrix(matrix):
    values, vectors = leading_eigenpairs(matrix, 32)
    known = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, known, atol=1e-13 * max(1, known[0]))
    assert np.allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * max(1, known[0]))
    middle = (known[0] + known[-1]) / 2 + 0.01
    assert count_above(matrix, middle) == (known > middle).sum()


def test_whitened_vectors_are_uncorrelated(spark):
    random = np.random.default_rng(3)
    rows = random.normal(size=(500, 5)) @ random.normal(size=(5, 5)) + 1e4
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, vector array<double>")
    odd = [(-1, None), (-2, []), (-3, [1.0, None, 1.0, 1.0, 1.0]), (-4, [float("nan")] * 5), (-5, [float("inf")] * 5), (-6, [1.0, 2.0])]
    frame = frame.unionByName(spark.createDataFrame(odd, frame.schema)).withColumn("whitened", frame.id)
    model = fit_whitening(frame, components=3)
    assert model.n == 500 and len(model.variances) == 3
    whole = np.cov(rows.T, bias=True)
    assert np.allclose(model.variances, np.linalg.eigvalsh(whole)[::-1][:3])
    assert np.isclose(model.total, np.trace(whole))
    found = whiten(frame, model)
    assert found.where("whitened_ IS NULL").count() == len(odd)
    got = np.array([r[0] for r in found.where("id >= 0").orderBy("id").select("whitened_").collect()])
    assert np.allclose(np.cov(got.T, bias=True), np.eye(3), atol=1e-9)
    assert identity_error(found.where("id >= 0").select("whitened_"), 3, 500) < 1e-9
    assert identity_error(found.where("id >= 0").select(found.vector), 5, 500) > 0.1


def test_tables_without_spread(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    for rows in (frame, frame.where("id = 1"), frame.where("false")):
        model = fit_whitening(rows)
        assert len(model.variances) == 0
        assert all(not r.whitened for r in whiten(frame, model).collect())
