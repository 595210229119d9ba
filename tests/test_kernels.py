import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from halfspace.kernels.bases import Basis, Indicators, Polynomial
from halfspace.kernels.batches import feature_matrix, split_batch_by_key
from halfspace.kernels.learning import exact_curvature, logistic_sums
from halfspace.kernels.scoring import positive_side_counts
from halfspace.training.blocks import Totals
from tests import brute_force as plain
from tests.helpers import make_noisy_classes

FEATURES, LABELS = make_noisy_classes(5000)
POSITIONS = np.random.default_rng(0).integers([0, 3], [3, 7], (5000, 2))
BASES = {
    "plain": (Basis(2), FEATURES, plain.with_intercept(FEATURES)),
    "polynomial": (Polynomial(4), FEATURES, plain.monomials(FEATURES, 4)),
    "indicators": (
        Indicators(2, 7),
        np.hstack([FEATURES, POSITIONS]),
        plain.with_intercept(np.hstack([FEATURES, np.eye(7)[POSITIONS].sum(axis=1)])),
    ),
}


@pytest.mark.parametrize("n_models", [1, 2, 30])
@pytest.mark.parametrize("kind", BASES)
def test_logistic_sums_match_reference_for_unsaturated_and_saturated_models(
    kind, n_models
):
    basis, features, design = BASES[kind]
    weights = np.random.default_rng(1).normal(size=(n_models, basis.width))
    weights[-1] *= 5000
    positive_labels = np.arange(n_models) % 2
    matrix = np.vstack([features.T, LABELS])
    with_hessian = Totals(
        basis, logistic_sums(basis, matrix, weights, positive_labels, exact_curvature)
    )
    without_hessian = Totals(
        basis, logistic_sums(basis, matrix, weights, positive_labels, None)
    )
    for i, (model_weights, positive_label) in enumerate(zip(weights, positive_labels)):
        targets = LABELS == positive_label
        probs = plain.probability(design @ model_weights)
        assert_allclose(
            with_hessian[i].loss / len(LABELS),
            plain.cost(design, targets, model_weights),
        )
        assert_allclose(with_hessian[i].gradient, (probs - targets) @ design, atol=1e-9)
        assert_allclose(
            with_hessian[i].hessian,
            design.T * (probs * (1 - probs)) @ design,
            atol=1e-9,
        )
        assert_allclose(
            100 * without_hessian[i].correct / len(LABELS),
            plain.accuracy(design, targets, model_weights),
        )


@given(
    st.lists(
        st.tuples(st.sampled_from([None, 0, 1]), st.sampled_from([None, "", "a"])),
        max_size=30,
    )
)
def test_split_batch_by_key_preserves_rows_and_splits_on_key_changes(keys):
    schema = pa.schema({"number": pa.int64(), "text": pa.string()})
    batch = pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, key)) for key in keys], schema
    )
    runs = [
        [tuple(row.values()) for row in run.to_pylist()]
        for run in split_batch_by_key(batch, schema.names)
    ]
    assert sum(runs, []) == keys
    assert all(len(set(run)) == 1 for run in runs)
    assert all(first[0] != second[0] for first, second in zip(runs, runs[1:]))


@pytest.mark.parametrize(
    "vectors", [[[1.0], None], [[1.0], [1.0, 2.0]], [[1.0], [None]], [[1.0], [np.inf]]]
)
def test_feature_matrix_rejects_invalid_vectors(vectors):
    with pytest.raises(ValueError, match="validate"):
        feature_matrix(pa.array(vectors))


@pytest.mark.parametrize("grid", [None, 1.0, 100.0])
def test_pruned_counts_match_brute_force(grid):
    rng = np.random.default_rng(2)
    features = rng.standard_cauchy((2, 6000)) + 6
    weights = rng.normal(size=(700, 3))
    if grid:
        features = features // grid * 0.1
        weights = np.rint(2 * weights) * 0.3
    scores = (
        weights[:, :1] + weights[:, 1:2] * features[0] + weights[:, 2:] * features[1]
    )
    assert (positive_side_counts(features, weights) == (scores > 0).sum(axis=1)).all()
