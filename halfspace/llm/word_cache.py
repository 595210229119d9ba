"""Tokenize each distinct word only once, for tokenizers whose tokens never cross a word boundary."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per call, large enough to amortize the scan over the cached words.
SLICE_BYTES = 4 << 20

_WORDS_PER_CALL = 500


def encode_by_distinct_word(
    texts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text (a list of words), applying ``encode`` only to the distinct words."""
    words = texts.flatten().cast(pa.string()).dictionary_encode()
    ids_per_word = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(texts.offsets), ids_per_word.values
    )


class WordCache:
    """Caches token ids by word, up to ``max_bytes``. There is no eviction, since frequent words appear early."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 48 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        return encode_by_distinct_word(texts, self._look_up)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        slots = np.full(len(distinct_words), -1, np.int32)
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        # Group purely alphabetic words together, since the encoder may have a fast path for them.
        misses = np.flatnonzero(slots < 0)
        misses = misses[
            pc.array_sort_indices(pc.utf8_is_alpha(distinct_words.take(misses)))
        ]
        new_words, slots[misses] = distinct_words.take(misses), len(
            self._words
        ) + np.arange(len(misses))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._encode_words(words.to_pylist()) for words in batches)]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(slots)
