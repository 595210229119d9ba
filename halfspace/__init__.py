"""Binary linear classification on Spark DataFrames.

The most commonly used APIs are re-exported here; see the subpackages for the rest.
"""

from halfspace.model import LinearModel
from halfspace.operators.encoding import (
    Vocabulary,
    encode_columns,
    encode_indicators,
    encode_positions,
    fit_vocabulary,
)
from halfspace.operators.examples import (
    labeled_examples,
    matrix_examples,
    with_features,
)
from halfspace.operators.metrics import evaluate_models
from halfspace.operators.splitting import assign_folds, train_test_split
from halfspace.session import build_session
from halfspace.sources.labeled_csv import read_labeled_csv
from halfspace.sources.model_store import ModelStore, model_table
from halfspace.training.logistic import Descent, fit_logistic
from halfspace.training.newton import Newton, fit_newton
from halfspace.training.perceptron import fit_perceptron
from halfspace.training.random_search import draw_candidates, fit_random_search

__all__ = [
    "Descent",
    "LinearModel",
    "ModelStore",
    "Newton",
    "Vocabulary",
    "assign_folds",
    "build_session",
    "draw_candidates",
    "encode_columns",
    "encode_indicators",
    "encode_positions",
    "evaluate_models",
    "fit_logistic",
    "fit_newton",
    "fit_perceptron",
    "fit_random_search",
    "fit_vocabulary",
    "labeled_examples",
    "matrix_examples",
    "model_table",
    "read_labeled_csv",
    "train_test_split",
    "with_features",
]
