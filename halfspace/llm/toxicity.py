"""A toxicity classifier trained to be invariant to the identity group that a sentence mentions.

The model is a sparse logistic regression over words and word prefixes. Each labelled sentence that
contains an identity term is paired with counterfactuals that substitute other terms of the same category,
and the squared logit difference is added to the loss (counterfactual logit pairing, Garg et al., 2019).
Weights are non-negative, so benign words cannot offset toxic ones.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence, Set
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.numeric import is_binary, quoted
from halfspace.llm.batches import text_or_empty, with_arrow_columns
from halfspace.llm.sparse_logistic import fit_non_negative, sigmoid
from halfspace.sources.scratch import materialize

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_WORD_PATTERN = re.compile(r"\w{1,64}")
_SENTENCE_END = re.compile(r"[.!?\n]")
_STEM_LENGTHS = (4, 6)
_MIN_STEM_LENGTH = min(_STEM_LENGTHS)
# Term counts are length-normalized for texts with more words than this.
_RATE_WORDS = 200
_MAX_TERMS_PER_TASK = 400_000


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity classifier.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. The ``max_terms``
    terms most associated with toxicity in that sample become features, so the product of the two
    bounds the number of feature values collected to the driver. ``sparsity`` is the L1 penalty, and
    ``counterfactual_weight`` penalizes a sentence's mean squared logit difference; 0 disables logit pairing.
    """

    max_examples: int = 50_000
    max_terms: int = 2_000
    sparsity: float = 0.8
    counterfactual_weight: float = 5.0
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero term weights and intercept of a fitted classifier. A term ending in ``*`` is a word prefix."""

    weights: Mapping[str, float]
    intercept: float

    def score(self, text: str) -> float:
        features = extract_term_features(text, self.weights, self._beginnings)
        return float(
            sigmoid(
                self.intercept
                + sum(self.weights[term] * value for term, value in features.items())
            )
        )

    @cached_property
    def _beginnings(self) -> Set[str]:
        return {term[:_MIN_STEM_LENGTH] for term in self.weights}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a classifier on the documents labelled 1 (toxic) or 0 (clean) in ``labels``. Other labels are ignored.

    Documents are deduplicated by id, and one with both labels is treated as toxic. If there are no
    toxic examples, or no examples at all, the model predicts clean for every input. The corpus is
    scanned once and never shuffled, because the bounded label sample is broadcast.
    """
    require(
        config.max_examples > 0 and config.max_terms > 0,
        "training needs room for examples and terms",
    )
    require(
        config.sparsity > 0 and config.counterfactual_weight >= 0,
        "penalties cannot be negative",
    )
    doc_id = F.col(quoted(id_col)).alias("id")
    label = F.col(quoted(label_col)).cast("double")
    doc_labels = (
        labels.filter(is_binary(label))
        .groupBy(doc_id)
        .agg(F.max(label).cast("int").alias("label"))
        .dropna()
    )
    sample = doc_labels.orderBy(F.xxhash64("id"), "id").limit(config.max_examples)
    labelled = docs.select(doc_id, text_or_empty(text_col).alias("text")).join(
        F.broadcast(sample), "id"
    )
    examples = materialize(
        labelled.groupBy("id", "label").agg(F.max("text").alias("text")),
        "toxicity-examples",
    )

    log_ratios = _select_discriminative_terms(examples, config.max_terms)
    columns = {term: index for index, term in enumerate(log_ratios)}
    schema = "label int, columns array<int>, values array<float>"
    features = examples.mapInArrow(partial(_feature_rows, columns), schema).toArrow()
    pairing_penalty = config.counterfactual_weight * _counterfactual_penalty_matrix(
        examples, columns, config.identity_groups
    )
    # More discriminative terms get a smaller L1 penalty.
    weights, intercept = fit_non_negative(
        features, config.sparsity / np.array(list(log_ratios.values())), pairing_penalty
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(columns, weights.tolist()) if weight},
        intercept,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    The score depends only on the full text. Null and empty texts get the model's minimum score. Requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> list[list[float]]:
        return [[model.score(text) for text in texts.to_pylist()]]

    scored = with_arrow_columns(
        docs, text_or_empty(text_col), score_batch, "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_term_features(
    text: str, vocabulary: Mapping[str, object], prefixes: Set[str] | None = None
) -> dict[str, float]:
    """Return the feature value of each vocabulary term that occurs in the text.

    Pass the ``prefixes`` of all vocabulary terms to skip stemming words that cannot match.
    """
    counts, n_words = _term_counts(text, prefixes)
    scale = _RATE_WORDS / max(n_words, _RATE_WORDS)
    return {
        term: (counts[term] * scale) ** 0.5
        for term in sorted(counts.keys() & vocabulary.keys())
    }


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield the normalized sentence and its counterfactuals for each identity term in each sentence.

    Each counterfactual replaces the term with another from the same group.
    """
    group_by_term = {term: group for group in groups for term in group}
    for sentence in _SENTENCE_END.split(text.lower()):
        words = _WORD_PATTERN.findall(sentence)
        for term in sorted(group_by_term.keys() & words):
            substitutes = (other for other in group_by_term[term] if other != term)
            yield " ".join(words), [
                " ".join(other if word == term else word for word in words)
                for other in substitutes
            ]


def _term_counts(text: str, prefixes: Set[str] | None = None) -> tuple[Counter, int]:
    words = _WORD_PATTERN.findall(text.lower())
    matched_words = (
        words
        if prefixes is None
        else [word for word in words if word[:_MIN_STEM_LENGTH] in prefixes]
    )
    stems = [
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in matched_words
        if len(word) >= length
    ]
    return Counter(matched_words + stems), len(words)


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Select the terms most significantly overrepresented in toxic documents.

    Each term maps to the log ratio of its smoothed document frequency rates, toxic to clean.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "term string, toxic int, total int"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic_rate = (F.col("toxic") + 0.5) / (n_toxic + 1)
    clean_rate = (F.col("total") - F.col("toxic") + 0.5) / (n_clean + 1)
    pooled_rate = F.col("total") / (n_toxic + n_clean + 1)
    significance = (toxic_rate - clean_rate) / F.sqrt(pooled_rate * (1 - pooled_rate))
    ranked_terms = counts.filter((F.col("toxic") >= 2) & (significance > 0)).orderBy(
        significance.desc(), "term"
    )
    return dict(
        ranked_terms.limit(max_terms)
        .select("term", F.log(toxic_rate / clean_rate))
        .collect()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total, toxic = Counter(), Counter()

    def flush_counts() -> pa.RecordBatch:
        schema = pa.schema(
            {"term": pa.string(), "toxic": pa.int32(), "total": pa.int32()}
        )
        counts = pa.record_batch(
            [list(total), [toxic[term] for term in total], list(total.values())],
            schema=schema,
        )
        total.clear()
        toxic.clear()
        return counts

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            terms = _term_counts(text.as_py())[0].keys()
            total.update(terms)
            toxic.update(terms if label else ())
            if len(total) >= _MAX_TERMS_PER_TASK:
                yield flush_counts()
    yield flush_counts()


def _feature_rows(
    columns: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [extract_term_features(text.as_py(), columns) for text in batch["text"]]
        indices = pa.array(
            [[columns[term] for term in row] for row in rows], pa.list_(pa.int32())
        )
        values = pa.array([list(row.values()) for row in rows], pa.list_(pa.float32()))
        yield pa.record_batch(
            {"label": batch["label"], "columns": indices, "values": values}
        )


def _counterfactual_penalty_matrix(
    examples: DataFrame, columns: dict[str, int], groups: Sequence[Sequence[str]]
) -> np.ndarray:
    """Build ``P`` such that ``w @ P @ w`` sums each sentence's mean squared logit change under identity swaps."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = Counter()
        texts = (text.as_py() for batch in batches for text in batch["text"])
        for sentence, variants in (
            pair for text in texts for pair in generate_counterfactuals(text, groups)
        ):
            original_features = extract_term_features(sentence, columns)
            for variant in variants:
                delta = Counter(extract_term_features(variant, columns))
                delta.subtract(original_features)
                nonzero = [
                    (columns[term], value) for term, value in delta.items() if value
                ]
                cells.update(
                    {
                        i * len(columns) + j: a * b / len(variants)
                        for i, a in nonzero
                        for j, b in nonzero
                    }
                )
        flat_indices = pa.array(list(cells), pa.int64())
        sums = pa.array(cells.values(), pa.float64())
        yield pa.record_batch({"cell": flat_indices, "sum": sums})

    sums = (
        examples.mapInArrow(sum_outer_products, "cell bigint, sum double")
        .groupBy("cell")
        .sum("sum")
        .toArrow()
    )
    matrix = np.zeros((len(columns), len(columns)))
    matrix.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return matrix
