"""SentencePiece encoding that tracks each piece's byte span in the original text.

Texts are normalised here to record their alignment. The ``sentencepiece`` library only segments the
normalised text, and each piece boundary is mapped back to a source offset through the alignment.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from halfspace.functions.numeric import quoted
from halfspace.llm.batches import (
    to_list_array,
    cache_per_worker,
    text_or_empty,
    with_arrow_columns,
)
from halfspace.llm.normalizer import SPACE_SYMBOL, CharacterMap, Normalizer
from halfspace.llm.word_cache import WordCache

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE = 3
_BPE = 2
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
# Appending this normaliser spec to a model disables its character map, dummy prefix and extra-space removal.
_NO_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])

_SLICE_BYTES = 2 << 20


def encode_pieces(
    df: DataFrame, model_path: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add token ``ids`` and each token's UTF-8 byte span ``begins[i]:ends[i]`` in the original text.

    The ids match the ``sentencepiece`` library's, without BOS or EOS tokens. When several pieces share
    one source character, the last gets its span and the others get empty spans. ``round_trip`` also
    adds ``decoded``, the text decoded from the ids. Null and empty texts produce no pieces; long texts
    are not truncated.
    """
    get_model = cache_per_worker(
        df.sparkSession, SentencePieceModel, Path(model_path).read_bytes()
    )

    def encode(texts: pa.Array) -> list:
        ids, begins, ends = get_model().encode(texts)
        return (
            [ids, begins, ends, get_model().decode(ids)]
            if round_trip
            else [ids, begins, ends]
        )

    schema = "ids array<int>, begins array<int>, ends array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_arrow_columns(df, text_or_empty(text_col), encode, schema, _SLICE_BYTES)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each id list; null if the list is null or has a null or out-of-range id."""
    get_model = cache_per_worker(
        df.sparkSession, SentencePieceModel, Path(model_path).read_bytes()
    )
    return with_arrow_columns(
        df,
        F.col(quoted(ids_col)),
        lambda ids: [get_model().decode(ids)],
        "decoded string",
    )


class SentencePieceModel:
    """Executor-side wrapper around a SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        trainer_spec = _parse_nested_message(serialized, _TRAINER_SPEC)
        normalizer_spec = _parse_nested_message(serialized, _NORMALIZER_SPEC)
        pieces = [
            dict(_fields(value))
            for field_number, value in _fields(serialized)
            if field_number == _PIECES
        ]
        protected_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self._normalizer = Normalizer(
            (
                CharacterMap(normalizer_spec[_CHARACTER_MAP], protected_symbols)
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            add_dummy_space=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX)),
        )
        self._decoder = SentencePieceProcessor(model_proto=serialized)
        self._cutter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALISATION
        )
        byte_lengths = [
            1 if self._cutter.is_byte(id_) else len(piece[_PIECE_TEXT])
            for id_, piece in enumerate(pieces)
        ]
        self._widths = np.array(byte_lengths, np.int32)

        # If no piece spans a word and the following space, per-word BPE gives the same ids as whole-text BPE.
        crosses_word_boundary = re.compile(f"[^{SPACE_SYMBOL}]{SPACE_SYMBOL}").search
        by_word = trainer_spec.get(_MODEL_TYPE) == _BPE and trainer_spec.get(
            _BYTE_FALLBACK
        )
        by_word = by_word and not any(
            crosses_word_boundary(piece[_PIECE_TEXT].decode()) for piece in pieces
        )
        self._cache = WordCache(self._cut, max_bytes=16 << 20) if by_word else None

    def encode(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
        """Return each text's token ids and their start and end byte offsets."""
        normalized_texts, alignments = zip(
            *map(self._normalizer.normalize, texts.cast(pa.binary()).to_pylist())
        )
        ids = (
            self._cache.encode(_words(normalized_texts))
            if self._cache
            else self._cut(list(normalized_texts))
        )
        boundaries = [
            alignment[
                np.append(
                    0, np.cumsum(self._piece_widths(row.values.to_numpy(), normalized))
                )
            ]
            for row, normalized, alignment in zip(ids, normalized_texts, alignments)
        ]
        return (
            ids,
            to_list_array([offsets[:-1] for offsets in boundaries]),
            to_list_array([offsets[1:] for offsets in boundaries]),
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        return [self._decode(row.values) for row in ids]

    def _decode(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        values = ids.to_numpy()
        return (
            self._decoder.decode(values.tolist())
            if np.all((values >= 0) & (values < len(self._widths)))
            else None
        )

    def _cut(self, normalized_texts: list) -> pa.ListArray:
        return pa.array(
            self._cutter.encode(normalized_texts, num_threads=1), pa.list_(pa.int32())
        )

    def _piece_widths(self, ids: np.ndarray, normalized: bytes) -> np.ndarray:
        if self._cutter.unk_id() in ids:
            return np.array(
                [
                    len(piece.encode())
                    for piece in self._cutter.encode_as_pieces(normalized.decode())
                ]
            )
        return self._widths[ids]


def _words(normalized_texts: tuple[bytes, ...]) -> pa.ListArray:
    """Split normalised texts before each run of space symbols."""
    joined = b"".join(normalized_texts)
    data, (first, second, third) = (
        np.frombuffer(joined, np.uint8),
        SPACE_SYMBOL.encode(),
    )
    is_space = np.zeros(len(data) + 1, bool)
    is_space[:-3] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start = is_space & ~np.roll(is_space, 3)
    text_starts = np.cumsum([0, *map(len, normalized_texts)])
    is_start[text_starts] = True
    word_starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(joined)
    )
    return pa.ListArray.from_arrays(
        pc.cast(np.searchsorted(word_starts, text_starts), pa.int32()), words
    )


def _parse_nested_message(
    serialized: bytes, field_number: int
) -> dict[int, int | bytes]:
    """Parse the fields of a nested message. If it occurs more than once, later values override earlier ones."""
    return dict(
        _fields(
            b"".join(
                value for field, value in _fields(serialized) if field == field_number
            )
        )
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
