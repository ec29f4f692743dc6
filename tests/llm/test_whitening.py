import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from matchcast.llm import queries
from matchcast.llm.bit_planes import (
    max_bit_length,
    compute_gram_matrix,
    from_bit_planes,
    to_bit_planes,
)
from matchcast.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from matchcast.runtime import create_small_df
from tests.llm.corpus import (
    collect_sorted_by_id,
    get_executed_plan,
    with_conflicting_columns,
)


def make_embeddings_df(spark, vectors, ids=None):
    rows = zip(range(len(vectors)) if ids is None else ids, vectors, strict=True)
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)


def make_correlated_vectors(n, dimensions):
    rng = np.random.default_rng(n)
    return (
        rng.normal(size=(n, dimensions)) @ rng.normal(size=(dimensions, dimensions))
    ).tolist()


def whitening_by_brute_force(vectors, n_components):
    """Return whitened values, exact deviations and explained variance ratios, using an SVD of all vectors."""
    quantized = np.array(
        [[math.floor(64 * float(entry)) for entry in vector] for vector in vectors],
        object,
    )
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    u, singular_values, _ = np.linalg.svd(
        (scaled / len(quantized)).astype(float), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        u[:, :n_components] * math.sqrt(len(quantized)),
        (scaled**2).sum(axis=1).tolist(),
        variance_ratios[:n_components],
    )


def assert_same_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-8
    )


@st.composite
def matrices(draw):
    max_abs = 2 ** draw(st.sampled_from([0, 3, 20, 61]))
    shape = (draw(st.integers(1, 140)), draw(st.integers(1, 4)))
    return draw(arrays(np.int64, shape, elements=st.integers(-max_abs, max_abs)))


@settings(max_examples=60, deadline=None, database=None)
@given(matrices())
def test_bit_plane_popcounts_give_exact_gram_matrix(values):
    augmented = np.column_stack([values, np.ones(len(values), np.int64)]).astype(object)
    assert (
        compute_gram_matrix(values).tolist()
        == (augmented.T @ augmented)[np.triu_indices(augmented.shape[1])].tolist()
    )
    column = np.abs(values[:, 0])
    assert (
        from_bit_planes(
            to_bit_planes(column, max_bit_length(column)), len(column)
        ).tolist()
        == column.tolist()
    )


def test_whitening_matches_brute_force_and_drops_only_invalid_vectors(spark):
    valid_vectors = make_correlated_vectors(300, 6)
    valid_vectors += [valid_vectors[0]] * 150
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        *([value, *[1.0] * 5] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    df = make_embeddings_df(
        spark,
        [*valid_vectors, *invalid_vectors],
        [None, *range(1, 300), *[300] * 150, *range(400, 407)],
    )
    df = with_conflicting_columns(df, "whitened", "deviation", "vector", "count")
    whitening = fit_whitening(df, n_components=4)
    rows, (whitened, deviations, variance_ratios) = collect_sorted_by_id(
        whiten(df, whitening), "vec_id"
    ), whitening_by_brute_force(valid_vectors, 4)
    assert_same_up_to_signs(np.array([row["whitened"] for row in rows]), whitened)
    assert [row["deviation"] for row in rows] == deviations and rows[0][
        "vector"
    ] == "old"
    np.testing.assert_allclose(whitening.explained, variance_ratios)
    assert (
        identity_error(df, whitening)
        < 1e-12
        < 0.1
        < identity_error(df.filter("vec_id < 300"), whitening)
    )
    assert "Exchange" not in get_executed_plan(whiten(df, whitening))


def test_fit_is_bitwise_identical_across_partitionings_and_offsets(spark):
    df = make_embeddings_df(spark, make_correlated_vectors(9_000, 5))
    baseline = fit_whitening(df.coalesce(1))
    shifted = fit_whitening(df.repartition(40), grid=QuantizationGrid(offset=-(10**17)))
    assert (baseline.eigenvalues == shifted.eigenvalues).all() and (
        baseline.components == shifted.components
    ).all()
    assert shifted.sums == tuple(total - 9_000 * 10**17 for total in baseline.sums)


def test_drops_zero_variance_components_and_keeps_equal_variance_components(spark):
    df = make_embeddings_df(
        spark, [[a, b, a + b, a - b, 7.0] for a in (0.0, 1.0) for b in (0.0, 1.0)]
    )
    whitening = fit_whitening(df)
    assert (
        whitening.explained == pytest.approx([0.5, 0.5])
        and identity_error(df, whitening) < 1e-12
    )


def test_extreme_values_saturate_and_deviation_is_null_on_int64_overflow(spark):
    df = make_embeddings_df(spark, [[-1e300], [0.0], [1e300]])
    rows = collect_sorted_by_id(whiten(df, fit_whitening(df)), "vec_id")
    assert [row["deviation"] for row in rows] == [None, 0, None]
    assert [row["whitened"][0] for row in rows] == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )


@pytest.mark.parametrize(
    "vectors", [[], [None, []], [[1.0, 2.0]] * 3], ids=["empty", "unusable", "constant"]
)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
