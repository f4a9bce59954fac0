"""Test whitening against a singular value decomposition of the full data matrix."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import simulate_executor_loss, collect_rows
from usagerank.errors import InvalidInput
from usagerank.llm import whitening
from usagerank.llm.whitening import CholeskyWhitening, WhiteningModel
from usagerank.operators.reshape import create_small_dataframe


def table(spark, vectors):
    df = create_small_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return with_conflicting_columns(df.repartition(3))


def apply_whitening(df, model, num_components=None):
    rows = sorted(
        collect_rows(df.select("vec_id", model.transform("embedding", num_components)))
    )
    return [vector for _, vector in rows]


def make_rows_with_stddevs(stddevs, rows=600):
    """Return centred rows and their principal axes, with exactly ``stddevs`` along those axes."""
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(rows, len(stddevs)))
    axes = np.linalg.qr(rng.normal(size=(len(stddevs), len(stddevs))))[0]
    return (
        np.linalg.qr(noise - noise.mean(axis=0))[0] * math.sqrt(rows) * stddevs @ axes,
        axes,
    )


def test_fit_with_large_mean_takes_two_passes_despite_executor_loss(spark, monkeypatch):
    stddevs = np.array([9, 5, 2, 1, 0.5])
    original_gram = whitening._gram
    passes = []
    vectors, axes = make_rows_with_stddevs(stddevs)
    df = table(spark, (vectors + 1e6).tolist())

    def gram_with_executor_loss(*args):
        simulate_executor_loss(spark)
        passes.append(original_gram(*args))
        return passes[-1]

    monkeypatch.setattr(whitening, "_gram", gram_with_executor_loss)
    model = CholeskyWhitening().fit(df)
    assert len(passes) == 2 and model.count == 600
    assert model.explained == pytest.approx(stddevs**2 / (stddevs**2).sum(), rel=1e-9)
    assert np.abs(model.components @ axes.T) == pytest.approx(np.eye(5), abs=1e-9)
    expected = vectors @ model.components[:3].T / stddevs[:3]
    assert np.array(apply_whitening(df, model, 3)) == pytest.approx(expected, abs=1e-8)


def test_whitens_data_with_ill_conditioned_covariance(spark):
    stddevs = np.logspace(0, -11, 12)
    vectors, _ = make_rows_with_stddevs(stddevs)
    min_eigenvalue = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[0]
    assert not 0.5 < min_eigenvalue / stddevs[-1] ** 2 < 2

    df = table(spark, vectors.tolist())
    estimator = CholeskyWhitening()
    model = estimator.fit(df)
    assert np.sqrt(model.variances) / stddevs == pytest.approx(1, rel=1e-4)
    whitened_df = df.withColumn("vector", model.transform("embedding"))
    assert estimator.identity_error(whitened_df, "vector") < 1e-4
    assert estimator.identity_error(df, "embedding") > 0.9


def test_fit_skips_invalid_vectors_and_zero_variance_directions(spark):
    # The third entry is the sum of the first two, and the last is constant.
    valid = [
        [a, b, a + b, 0.1]
        for a, b in [(0.0, 0.0), (1.0, 5.0), (4.0, 2.0), (4.0, 2.0)] * 3
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf, 0.0, 0.0, 0.0],
    ]
    df = table(spark, valid + invalid)
    model = CholeskyWhitening().fit(df)
    expected = np.linalg.eigvalsh(np.cov(np.transpose(valid), bias=True))[:1:-1]
    assert model.count == 12 and model.variances == pytest.approx(expected, rel=1e-12)
    actual = apply_whitening(df, model, 8)
    assert actual[12:] == [None] * len(invalid)
    assert np.cov(np.transpose(actual[:12]), bias=True) == pytest.approx(
        np.eye(2), abs=1e-12
    )
    with pytest.raises(InvalidInput, match="more than 3"):
        CholeskyWhitening(max_dimensions=3).fit(df)


def test_equal_variances_yield_orthonormal_components(spark):
    model = CholeskyWhitening().fit(
        table(spark, [*np.eye(3).tolist(), *(-np.eye(3)).tolist()])
    )
    assert model.variances == pytest.approx([1 / 3] * 3)
    assert model.components @ model.components.T == pytest.approx(np.eye(3), abs=1e-12)


@pytest.mark.parametrize("copies", [0, 1, 7])
def test_zero_variance_yields_no_components(spark, copies):
    df = table(spark, [[0.1, 0.7]] * copies)
    model = CholeskyWhitening().fit(df)
    assert (model.count, len(model.explained)) == (copies, 0)
    assert apply_whitening(df, model) == [[]] * copies


def test_reloaded_model_inverts_whitening(spark, tmp_path):
    vectors, axes = make_rows_with_stddevs(np.array([7, 3, 1, 0.01]), rows=50)
    df = table(spark, [*(vectors + 40).tolist(), None, [1.0], [math.nan] * 4])
    fitted = CholeskyWhitening().fit(df)
    with pytest.raises(InvalidInput, match="no complete model"):
        WhiteningModel.load(spark, str(tmp_path))
    fitted.save(spark, str(tmp_path))
    loaded = WhiteningModel.load(spark, str(tmp_path))
    assert loaded.count == 50 and (loaded.components == fitted.components).all()

    for num_components in (None, 2):
        whitened_df = df.withColumn(
            "embedding", fitted.transform("embedding", num_components)
        )
        restored = sorted(
            collect_rows(
                whitened_df.select(
                    "vec_id", loaded.restore("embedding", num_components)
                )
            )
        )
        expected = vectors @ axes[:num_components].T @ axes[:num_components] + 40
        assert np.array([row[1] for row in restored[:50]]) == pytest.approx(
            expected, abs=1e-9
        )
        assert [row[1] for row in restored[50:]] == [None] * 3


def test_model_without_components_can_be_saved(spark, tmp_path):
    WhiteningModel(1, np.ones(3), np.zeros((0, 3)), np.zeros(0)).save(
        spark, str(tmp_path)
    )
    assert WhiteningModel.load(spark, str(tmp_path)).components.shape == (0, 3)
