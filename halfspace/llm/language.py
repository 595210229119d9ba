"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.numeric import quoted
from halfspace.llm.batches import slice_by_size, text_or_empty, with_arrow_columns
from halfspace.sources.scratch import materialize

UNDETERMINED = "und"
MAX_MODEL_CELLS = 64 << 20

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_UNKNOWN_PRIOR = 0.01
_SLICE_BYTES = 1 << 18
_MAX_COUNTERS_PER_TASK = 8 << 20


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of up to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def buckets(self, text: str) -> np.ndarray:
        """Return the bucket of each n-gram in the lower-cased text, or an empty array if it has no letters.

        Consecutive ASCII digits, punctuation and whitespace are collapsed into a single space.
        """
        if not any(map(str.isalpha, text)):
            return np.empty(0, np.uint32)
        codes = np.frombuffer(
            f" {text.lower()} ".encode(f"utf-32-{sys.byteorder[0]}e"), np.uint32
        )
        is_separator = (codes < ord("a")) | ((codes > ord("z")) & (codes < 0x80))
        codes = np.where(is_separator, ord(" "), codes)[
            np.append(True, ~(is_separator[1:] & is_separator[:-1]))
        ]
        hashes = [codes * _HASH_MULTIPLIER]
        for offset in range(1, self.longest):
            hashes.append((hashes[-1][:-1] ^ codes[offset:]) * _HASH_MULTIPLIER)
        return np.concatenate(hashes) >> (32 - self.bits)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes model with sorted language labels, log priors and one row of n-gram log probabilities per label."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NgramHasher

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior, using one sparse matrix product per batch."""
        features = [self.ngrams.buckets(text) for text in texts.to_pylist()]
        lengths = np.array([len(buckets) for buckets in features])
        predicted = np.full(len(features), UNDETERMINED, object)
        scores = np.zeros(len(features))
        valid = lengths > 0
        if self.languages and valid.any():
            indices = np.concatenate(features, dtype=np.intp)
            offsets = (np.cumsum(lengths) - lengths)[valid]
            sums = [
                np.add.reduceat(row.take(indices), offsets, dtype=np.float64)
                for row in self.log_probabilities
            ]
            # Each n-gram order covers the whole text, so average the log-likelihood over orders.
            log_joint = np.column_stack(sums) / self.ngrams.longest + self.log_priors
            predicted[valid] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            # Model all unknown languages as one extra class with a uniform distribution over buckets.
            log_unknown = (
                np.log(_UNKNOWN_PRIOR)
                - np.log(self.ngrams.n_buckets) * lengths[valid] / self.ngrams.longest
            )
            logits = np.column_stack([log_joint, log_unknown])
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            scores[valid] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return predicted, scores


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    ngrams: NgramHasher = NgramHasher(),
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit a model from per-language n-gram counts over the full texts. Rows are not deduplicated.

    Rows with a null language or no letters are ignored; if none remain, the model has no languages.
    Tasks pre-aggregate their counts before the shuffle. Only the language-by-bucket table is collected
    to the driver, after its size is checked against :data:`MAX_MODEL_CELLS`.
    """
    require(
        smoothing > 0 and ngrams.longest > 0,
        "smoothing and the n-gram length must be positive",
    )
    require(0 < ngrams.bits <= 24, "n-grams are hashed into 1 to 24 bits")
    language = F.col(quoted(lang_col)).cast("string")
    labelled = docs.select(
        language.alias("lang"), text_or_empty(text_col).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, ngrams), "lang string, bucket int, n bigint"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        "ngram-counts",
    )
    n_languages = totals.filter(F.col("bucket") == ngrams.n_buckets).count()
    require(
        n_languages * ngrams.n_buckets <= MAX_MODEL_CELLS,
        f"{n_languages} languages need fewer buckets",
    )

    table = totals.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    count_matrix = np.zeros((n_languages, ngrams.n_buckets + 1))
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[lang_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
    ngram_counts = count_matrix[:, :-1]
    doc_counts = count_matrix[:, -1]

    # Unseen buckets share the same Good-Turing mass in every language, to avoid bias towards the rarest language.
    bucket_totals = ngram_counts.sum(axis=0)
    is_seen = bucket_totals > 0
    unseen_mass = (np.sum(bucket_totals == 1) + 1) / (bucket_totals.sum() + 1)
    smoothed = ngram_counts[:, is_seen] + smoothing
    log_probabilities = np.full(
        ngram_counts.shape, np.log(unseen_mass / ngrams.n_buckets), np.float32
    )
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        ngrams,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using the full text as the only input.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model has
    no languages. A text unlike any training language, such as one in another script, gets the closest
    language with a score near 0. Ties are broken by language sort order. Does not shuffle.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = model.languages
    log_priors = model.log_priors
    ngrams = model.ngrams

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return LanguageModel(languages, log_priors, broadcast.value, ngrams).predict(
            texts
        )

    return with_arrow_columns(
        docs,
        text_or_empty(text_col),
        predict,
        "lang_pred string, score double",
        _SLICE_BYTES,
    )


def _count_ngrams(
    ngrams: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts by language and bucket. An extra final bucket holds the document count."""
    counts = defaultdict(partial(np.zeros, ngrams.n_buckets + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in slice_by_size(
                batch["text"].filter(pc.equal(batch["lang"], language)), _SLICE_BYTES
            ):
                features = [ngrams.buckets(text) for text in texts.to_pylist()]
                counts[language][:-1] += np.bincount(
                    np.concatenate(features), minlength=ngrams.n_buckets
                )
                counts[language][-1] += sum(len(buckets) > 0 for buckets in features)
            if len(counts) * ngrams.n_buckets >= _MAX_COUNTERS_PER_TASK:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        language, lang_counts = counts.popitem()
        buckets = np.flatnonzero(lang_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": lang_counts[buckets],
            }
        )
