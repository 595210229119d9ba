"""Tokenise documents and chunk their token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfspace.errors import require
from halfspace.functions.numeric import quoted
from halfspace.llm.batches import (
    lean_worker,
    cache_per_worker,
    slice_by_size,
    text_or_empty,
)
from halfspace.llm.word_cache import SLICE_BYTES, WordCache, encode_by_distinct_word

ID_TYPE = np.dtype("<u4")

_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's  TWO\twords,\nThen 42 more?! Odd: Größe; done... \r\n"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it into pieces of at most ``max_length`` tokens.

    Each output row has the document id, the zero-based ``piece`` index, ``start`` (its token offset in the
    document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Other columns are ignored.
    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are processed
    like any other.

    ``by_word`` tokenises each distinct word once, which is several times faster and gives the same ids
    for a tokenizer that drops whitespace, lowercases, and splits punctuation from letters. An error is
    raised if the tokenizer fails a check for these properties on a probe text.
    """
    require(max_length > 0, "a piece must hold at least one token")
    definition = Path(tokenizer_path).read_bytes()
    if by_word:
        require(
            _supports_per_word_encoding(definition),
            "by_word would alter ids: this tokenizer encodes white space or case",
        )
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_Encoder, by_word=by_word), definition
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_worker():
            for batch in batches:
                doc_ids = batch["id"]
                for texts in slice_by_size(batch["text"], SLICE_BYTES):
                    yield _chunk_token_ids(
                        doc_ids[: len(texts)],
                        get_encoder().encode(texts),
                        max_length,
                        end_id,
                    )
                    doc_ids = doc_ids[len(texts) :]

    texts = docs.select(
        F.col(quoted(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)


class _Encoder:
    def __init__(self, definition: bytes, by_word: bool) -> None:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_new_words) if by_word else None
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            words = pc.ascii_split_whitespace(texts)
            return encode_by_distinct_word(
                words,
                lambda distinct_words: self._cache.encode(
                    _split_trailing_punctuation(distinct_words)
                ),
            )
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def _encode_new_words(self, words: list[str]) -> pa.ListArray:
        """Encode uncached words.

        If all are alphabetic and end-of-word tokens delimit them, encode them as one text at half the cost.
        """
        if self._ends_word.any() and all(map(str.isalpha, words)):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return pa.ListArray.from_arrays(
                    np.append(0, word_ends).astype(np.int32), ids
                )
        return _encode_words(self._tokenizer, words)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split each word into a stem and trailing punctuation, so that "Word," and "word" share a cache entry.

    Punctuation is only split off when it follows an ASCII letter.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    case_folded = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(words), words)
    last_bytes = pc.binary_slice(stems.view(pa.binary()), -1).view(pa.string())
    lengths = pc.binary_length(words).to_numpy()
    split_points = np.where(
        pc.ascii_is_alpha(last_bytes), pc.binary_length(stems), lengths
    )
    offsets = np.cumsum(
        np.append(0, np.column_stack([split_points, lengths - split_points])),
        dtype=np.int32,
    )
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), case_folded.buffers()[2]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(parts) + 1, 2, dtype=np.int32), parts
    )


def _supports_per_word_encoding(definition: bytes) -> bool:
    full_text_ids, per_word_ids = (
        _Encoder(definition, by_word).encode(pa.array([_PROBE_TEXT]))
        for by_word in (False, True)
    )
    return full_text_ids.equals(per_word_ids)


def _chunk_token_ids(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id)
    token_counts = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(
        np.int32
    )
    columns = {
        "id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_length,
    }
    packed_ids = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
    )
    return pa.record_batch(columns | {"length": lengths, "ids": packed_ids})
