"""Test FEAST and whitening against NumPy's dense eigensolver."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from retailflow.llm import feast, jobs
from retailflow.llm.whitening import fit_whitening, identity_error, with_whitened
from tests.shops import collect_as_dict, rows_of

SPECTRA = {
    "flat": np.linspace(1, 1.2, 64),
    "steep": 0.3 ** np.arange(16),
    "tied": np.repeat([5.0, 3.0, 3.0 + 1e-13, 1.0], 6),
    "all equal": np.ones(12),
    "one giant": np.append(1e8, np.linspace(1, 2, 40)),
    "low rank": np.append([4.0, 2.0, 1.0], np.zeros(20)),
    "one dimension": np.ones(1),
}


def make_covariance_matrix(eigenvalues: np.ndarray) -> np.ndarray:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return eigenvectors * (eigenvalues / eigenvalues.sum()) @ eigenvectors.T


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    return df.withColumns(
        dict.fromkeys(("vector", "whitened", "pos", "row"), lit("extra"))
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("wanted", [8, 100])
def test_feast_finds_largest_eigenpairs_to_double_precision(name, wanted):
    matrix = make_covariance_matrix(SPECTRA[name])
    eigenpairs = [
        feast.compute_eigenpairs(matrix, interval)
        for interval in feast.find_top_intervals(matrix, wanted, 5)
    ]
    eigenvalues, eigenvectors = (np.hstack(parts) for parts in zip(*eigenpairs))
    expected = np.linalg.eigvalsh(matrix)[::-1][: np.count_nonzero(SPECTRA[name])]
    assert min(wanted, len(expected)) <= len(eigenvalues) <= len(expected)
    assert np.allclose(
        np.sort(eigenvalues)[::-1], expected[: len(eigenvalues)], rtol=0, atol=1e-14
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13
    assert np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-6
    )


def test_inertia_counts_eigenvalues_and_missed_eigenvalue_raises():
    matrix = make_covariance_matrix(SPECTRA["flat"])
    shifts = np.linspace(0.0131, 0.0183, 50)
    expected = (np.linalg.eigvalsh(matrix)[:, None] > shifts).sum(axis=0)
    assert feast.InertiaCounter(matrix).above(shifts).tolist() == expected.tolist()
    (interval,) = feast.find_top_intervals(matrix, 8)
    with pytest.raises(ArithmeticError):
        feast.compute_eigenpairs(matrix, interval._replace(block=interval.count - 1))


def test_whitens_vectors_with_large_mean_and_skips_invalid_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1e9
    data[1] = data[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        *([value] + [1.0] * 5 for value in (None, np.nan, np.inf, -np.inf)),
    ]
    vectors_df = create_vectors_df(
        spark, list(enumerate(data.tolist() + invalid_vectors))
    )
    model = fit_whitening(vectors_df)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov((data - 1e9).T, bias=True))
    assert model.count == 300 and np.allclose(
        model.variances, eigenvalues[::-1], rtol=1e-10
    )

    result_df = with_whitened(vectors_df, model)
    actual = collect_as_dict(result_df, "vec_id", "whitened")
    assert result_df.columns == vectors_df.columns and identity_error(result_df) < 1e-9
    assert [actual[vec_id] for vec_id in range(300, len(actual))] == [None] * len(
        invalid_vectors
    )
    signs = np.sign(np.diag(model.components @ eigenvectors[:, ::-1]))
    expected = ((data - 1e9) - (data - 1e9).mean(axis=0)) @ (
        eigenvectors / np.sqrt(eigenvalues)
    )[:, ::-1]
    assert np.allclose(
        [actual[vec_id] for vec_id in range(300)], expected * signs, atol=1e-5
    )


@pytest.mark.parametrize(
    ("rows", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0.0, 0.0, 1.0], [2.0, 2.0, 1.0]], 1),
    ],
)
def test_zero_variance_directions_produce_no_components(spark, rows, components):
    report = rows_of(
        jobs.whitening_report(create_vectors_df(spark, list(enumerate(rows))), 8)
    )
    assert len(report) == components * len(rows)
    assert [(abs(row["whitened"]), row["explained"]) for row in report] == [
        pytest.approx((1, 1))
    ] * len(report)


def test_dimension_tie_prefers_longer_vectors_and_skips_oversized_outlier(spark):
    rows = [[1.0], [2.0], [0.0, 1.0], [4.0, 3.0], [1.0] * 9]
    model = fit_whitening(
        create_vectors_df(spark, list(enumerate(rows))), max_dimensions=2
    )
    assert (model.count, model.mean.tolist()) == (2, [2.0, 2.0])
    assert model.variances == pytest.approx([5.0])


def test_exceeding_max_dimensions_raises(spark):
    with pytest.raises(ValueError):
        fit_whitening(create_vectors_df(spark, [(1, [1.0] * 5)]), max_dimensions=4)


def test_job_matches_dense_eigendecomposition(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "embeddings.parquet").sort_by("vec_id")
    data = np.array(table["embedding"].to_pylist())
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = ((data - data.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-9:-1
    ]
    report = jobs.whitened_embeddings(spark, str(data_dir / "sf0.001")).toArrow()
    report = report.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = report["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-9
    )
    assert np.allclose(
        report["explained"].to_numpy()[:8], eigenvalues[:-9:-1] / eigenvalues.sum()
    )
    assert set(report["n"].to_pylist()) == {len(data)}
    assert report["identity_error"].to_numpy().max() < 1e-10
