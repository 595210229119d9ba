"""Queries that fit models on a whole table or per group."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.functions.numeric import all_finite
from halfspace.kernels.bases import monomial_exponents
from halfspace.queries import inputs
from halfspace.queries.inputs import (
    DOG,
    L2_DEGREE,
    L2_DESCENT,
    UNREGULARIZED_DESCENT,
    line_weight_columns,
)
from halfspace.sources.model_store import ModelStore
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.tables import read_table
from halfspace.sources.versions import publish_table
from halfspace.training.groups import fit_logistic_per_group, fit_perceptron_per_group
from halfspace.training.logistic import (
    Descent,
    ModelSpec,
    warm_start_models,
    fit_logistic,
    fit_models,
    resume_logistic,
)
from halfspace.training.newton import Newton, fit_minibatch, fit_newton
from halfspace.training.one_vs_rest import fit_one_vs_rest, predict_one_vs_rest
from halfspace.training.perceptron import fit_perceptron
from halfspace.training.progress import Progress
from halfspace.training.random_search import (
    approx_best_candidate,
    select_best_candidates,
    select_best_per_budget,
    error_counts,
)
from halfspace.training.selection import SEARCH_BUDGETS


def random_search_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best stored candidate for each search budget to show the effect of a larger budget."""
    candidates = inputs.read_stored_candidates(spark, folder)
    best = select_best_per_budget(
        inputs.read_pet_examples(spark, folder),
        candidates,
        SEARCH_BUDGETS,
        positive_label=DOG,
    )
    return best.select("k", "candidate_id", *line_weight_columns("theta"), "errors")


def approx_random_search(spark: SparkSession, folder: str) -> DataFrame:
    """Use sampling to find a stored candidate whose error rate is within 0.5 percentage points of the best."""
    candidates = inputs.read_stored_candidates(spark, folder)
    return approx_best_candidate(
        inputs.read_pet_examples(spark, folder),
        candidates,
        positive_label=DOG,
        tolerance=0.005,
    )


def random_search_per_shelter(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best stored candidate for each shelter."""
    candidates = inputs.read_stored_candidates(spark, folder)
    counts = error_counts(
        inputs.read_pet_examples(spark, folder),
        candidates,
        ["shelter_id"],
        positive_label=DOG,
    )
    return select_best_candidates(counts, ["shelter_id"]).select(
        "shelter_id", "n_rows", "candidate_id", "errors"
    )


def perceptron_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weights after ten perceptron steps on the wide matrix."""
    fit = fit_perceptron(inputs.read_wide_examples(spark, folder), ["row_id"], steps=10)
    rows = [(pos, weight, fit.updates) for pos, weight in enumerate(fit.model.weights)]
    return create_small_dataframe(spark, rows, "pos int, weight double, updates int")


def perceptron_per_set(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one perceptron per exercise set and report whether it separated the classes within 100 updates."""
    fits = fit_perceptron_per_group(
        inputs.read_point_examples(spark, folder),
        "set_id",
        2,
        inputs.POINT_ORDER_COLUMNS,
        max_updates=100,
    )
    return fits.select(
        "set_id", "n_rows", "updates", *line_weight_columns("theta"), "separated"
    )


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weights after 100 unregularised gradient descent steps on the wide matrix."""
    fit = fit_logistic(inputs.read_wide_examples(spark, folder), UNREGULARIZED_DESCENT)
    return fit.final.by_term(spark).selectExpr("term AS pos", "weight", "n_rows")


def l2_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit L2-regularised weights on the wide matrix, with and without a penalty on the intercept."""
    intercept_options = (True, False)
    specs = [
        ModelSpec(replace(L2_DESCENT, penalize_intercept=penalize))
        for penalize in intercept_options
    ]
    states = fit_models(inputs.read_wide_examples(spark, folder), specs)
    rows = [
        (penalize, *indexed_weight)
        for penalize, state in zip(intercept_options, states)
        for indexed_weight in enumerate(state.weights)
    ]
    return create_small_dataframe(
        spark, rows, "penalize_intercept boolean, pos int, weight double"
    )


def minibatch_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit near-optimal regularised weights using mini-batches, in at most five passes over the wide matrix."""
    fit = fit_minibatch(
        inputs.read_wide_examples(spark, folder), "row_id", L2_DESCENT.l2, max_passes=5
    )
    return fit.final.by_term(spark).selectExpr(
        "term AS pos", "weight", "n_rows", "cost"
    )


def logistic_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start each pet model from its stored weights and run 100 more gradient descent steps."""
    models = inputs.read_stored_models(spark, folder, "pets")
    trained_models = warm_start_models(
        inputs.read_pet_examples(spark, folder), models, UNREGULARIZED_DESCENT
    )
    return trained_models.select(
        "model_name", *line_weight_columns("w"), "loss_start", "loss_end"
    )


def logistic_per_shelter(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one unregularised logistic model per shelter."""
    models = fit_logistic_per_group(
        inputs.read_pet_examples(spark, folder), "shelter_id", 2, UNREGULARIZED_DESCENT
    )
    return models.select("shelter_id", "n_rows", *line_weight_columns("w"), "loss")


def polynomial_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quadratic model on all labelled ring points and return its in-sample predictions."""
    examples = inputs.read_ring_examples(spark, folder)
    model = fit_logistic(
        examples, Descent(learning_rate=0.6, steps=100), degree=2
    ).model
    return model.transform(examples).select(
        "point_id", "label", "probability", inputs.boolean_prediction()
    )


def polynomial_l2_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the regularised degree-15 ring model, round-trip it through a model store and return its weights by term."""
    fit = fit_logistic(inputs.read_ring_examples(spark, folder), L2_DESCENT, L2_DEGREE)
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    store.save(replace(fit.model, model_name="ring_l2"))
    model = store.load("ring_l2")
    rows = [
        (term, *powers, model.weights[term])
        for term, powers in enumerate(monomial_exponents(model.degree))
    ]
    return create_small_dataframe(
        spark, rows, "term int, power_a int, power_b int, weight double"
    )


def polynomial_l2_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one regularised degree-15 model per collection batch, then publish and summarise the model table."""
    models = fit_logistic_per_group(
        inputs.read_ring_examples(spark, folder), "batch_id", 2, L2_DESCENT, L2_DEGREE
    )
    stored_models = publish_table(models, new_scratch_path(spark, "batch-models"))
    return stored_models.select(
        "batch_id", "n_rows", F.col("weights")[0].alias("intercept"), "cost", "accuracy"
    )


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost before and after each step of the regularised degree-15 fit."""
    history = fit_logistic(
        inputs.read_ring_examples(spark, folder), L2_DESCENT, L2_DEGREE
    ).history(spark)
    return history.select(
        "step", "cost_before", "cost_after", F.col("weights")[0].alias("intercept")
    )


def training_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a degree-20 fit at step 40, resume from its checkpoint and return the step-40 and final weights."""
    examples = inputs.read_ring_examples(spark, folder)
    checkpoint_path = new_scratch_path(spark, "progress")
    stop_step = 40
    fit_logistic(
        examples,
        Descent(learning_rate=0.6, steps=100),
        20,
        progress=Progress(spark, checkpoint_path),
        stop_after=stop_step,
    )
    resumed = resume_logistic(examples, Progress(spark, checkpoint_path))
    rows = [
        (term, *weights)
        for term, weights in enumerate(
            zip(resumed.states[stop_step].weights, resumed.final.weights)
        )
    ]
    return create_small_dataframe(
        spark, rows, "term int, weight_at_stop double, weight double"
    )


def l2_logistic_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the regularised degree-15 ring model to convergence using Newton's method."""
    fit = fit_newton(
        inputs.read_ring_examples(spark, folder), Newton(l2=L2_DESCENT.l2), L2_DEGREE
    )
    return fit.final.by_term(spark).select("term", "weight", "n_rows", "cost")


def embeddings_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a regularised one-vs-rest classifier and predict the class of each labelled embedding."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "features", F.col("embedding").cast("array<double>")
    )
    examples = vectors.filter(
        F.col("label").isNotNull()
        & all_finite(F.col("features"), inputs.N_EMBEDDING_FEATURES)
    )
    predictions = predict_one_vs_rest(examples, fit_one_vs_rest(examples, L2_DESCENT))
    return predictions.select("vec_id", "label", "predicted_label", "probability")
