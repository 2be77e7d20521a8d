import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rotorwatch.llm.eigen import leading_eigenpairs, tridiagonalize
from rotorwatch.llm.queries import whitened_embeddings
from rotorwatch.llm.whitening import fit_whitening
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_stored_rows,
    with_conflicting_columns,
)


def vectors(spark, rows, element_type: str = "double"):
    return spark.createDataFrame(
        list(enumerate(rows)), f"vec_id long, embedding array<{element_type}>"
    )


def collect_whitened_rows(model, df) -> list:
    return [row.whitened for row in model.transform(df).orderBy("vec_id").collect()]


def make_matrix_with_spectrum(eigenvalues) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "spread": make_matrix_with_spectrum(np.logspace(3, -6, 40)),
    "clusters": make_matrix_with_spectrum(
        [5] * 6 + [5 - 1e-13, 5 - 1e-9, 5 - 1e-5] + [1] * 20
    ),
    "low rank": make_matrix_with_spectrum([3e200, 1e200] + [0] * 30),
    "nearly equal pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "identity": np.eye(20),
    "equal blocks": np.kron(np.eye(6), np.ones((3, 3))),
    "zero": np.zeros((3, 3)),
    "one entry": np.array([[4.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 16)
    tolerance = 1e-13 * np.abs(matrix).max()
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:16]).max() <= tolerance
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= 10 * tolerance
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_count_returns_number_of_eigenvalues_below_each_bound():
    tridiagonal, _ = tridiagonalize(make_matrix_with_spectrum([1, 2, 2, 3, 7]))
    assert list(tridiagonal.count_below(np.array([0, 1.5, 2.5, 6, 8]))) == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, corpus_dir):
    ids, embeddings = zip(
        *sorted(read_stored_rows(corpus_dir, "embeddings", "vec_id", "embedding"))
    )
    points = np.floor(64 * np.array(embeddings)).astype(np.int64) + 1_000_000
    unique_points = np.unique(points, axis=0)
    scaled_deviations = len(unique_points) * points - unique_points.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    expected = (
        scaled_deviations / len(unique_points) @ eigenvectors / np.sqrt(variances)
    )[:, :-17:-1]

    result = whitened_embeddings(spark, str(corpus_dir))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = result.toPandas().pivot(index="vec_id", columns="component")
    assert tuple(actual.index) == ids and list(actual.whitened.columns) == list(
        range(1, 17)
    )
    assert (actual.n == len(unique_points)).all(axis=None) and (
        actual.identity_error < 1e-12
    ).all(axis=None)
    assert (
        actual.deviation.to_numpy()
        == np.square(scaled_deviations).sum(axis=1, keepdims=True)
    ).all()
    assert np.allclose(
        actual.explained, variances[:-17:-1] / variances.sum(), rtol=1e-12
    )
    signs = np.sign((actual.whitened.to_numpy() * expected).sum(axis=0))
    assert np.allclose(actual.whitened, expected * signs, atol=1e-9)


@pytest.mark.parametrize(("kind", "offset"), [("long", 2**61), ("double", 1e12)])
def test_whitening_preserves_precision_with_large_offset_and_many_partitions(
    spark, as_if_large, kind, offset
):
    points = np.random.default_rng(2).integers(-9, 9, size=(300, 5)) * [1, 2, 3, 5, 8]
    points[::3] = points[0]
    df = vectors(spark, (points + offset).tolist(), kind).repartition(20)
    model = fit_whitening(df, 3)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[:-4:-1], rel=1e-12
    )
    assert np.cov(
        np.array(collect_whitened_rows(model, df)).T, bias=True
    ) == pytest.approx(np.eye(3), abs=1e-12)


def test_whitening_handles_malformed_vectors_equal_variances_and_conflicting_columns(
    spark,
):
    valid_vectors = [[1.0, 0.0, 0.0], [-1.0], [0.0, 1.0], [0.0, -1.0, 0.0], []]
    df = with_conflicting_columns(
        vectors(spark, [*valid_vectors, None, [1.0, None], [math.nan], [math.inf]]),
        "Whitened",
    )
    model = fit_whitening(df, 16)
    assert model.center.rows == 5 and model.explained == pytest.approx([0.5, 0.5])
    rows = collect_whitened_rows(model, df)
    assert (
        np.square(rows[:5]).sum(axis=1) == pytest.approx([2.5] * 4 + [0])
        and rows[5:] == [None] * 4
    )
    assert model.identity_error(df) < 1e-12 and model.identity_error(df.limit(0)) == 1
    assert collect_whitened_rows(model, vectors(spark, [[1.0] * 4])) == [None]
    assert_conflicting_columns_preserved(model.transform(df))
    with pytest.raises(ValueError, match="max_width"):
        fit_whitening(df, 1, max_width=2)


@pytest.mark.parametrize("rows", [[], [None], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    df = vectors(spark, rows)
    assert collect_whitened_rows(fit_whitening(df, 2), df) == [
        None if row is None else [] for row in rows
    ]
    columns = {
        "vec_id": pa.array(range(len(rows)), pa.int64()),
        "embedding": pa.array(rows, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
