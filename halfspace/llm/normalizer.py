"""SentencePiece normalisation that tracks the source offset of each normalised byte."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPACE_SYMBOL = "▁"

_SPACE = ord(" ")


class RewriteResult(NamedTuple):
    """Rewritten bytes, with the source offset and output size (possibly 0) of each replacement."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class CharacterMap:
    """A model's compiled replacement rules: a double-array trie over UTF-8, then NUL-terminated replacements."""

    def __init__(
        self, charsmap: bytes, protected_symbols: Sequence[bytes] = ()
    ) -> None:
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._has_leaf = (units & 0x100) > 0
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF

        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._protected = sorted(protected_symbols, key=len)

    def rewrite(self, text: bytes) -> RewriteResult:
        """Apply the longest matching rule at each position, left to right. Unmatched characters are unchanged."""
        # A rule consumes `input_sizes` bytes and copies `output_sizes` bytes from `copy_offsets` in text + replacements.
        data, starts, input_sizes = _identity_rewrite(text)
        output_sizes = input_sizes.copy()
        copy_offsets = starts.copy()
        for matched, length, replacement_offsets in self._matches(data, starts):
            input_sizes[matched], copy_offsets[matched] = (
                length,
                len(data) + replacement_offsets,
            )
            output_sizes[matched] = (
                self._terminators[
                    np.searchsorted(self._terminators, replacement_offsets)
                ]
                - replacement_offsets
            )
        for symbol in self._protected:
            pos = -1
            while (pos := text.find(symbol, pos + 1)) >= 0:
                index = np.searchsorted(starts, pos)
                input_sizes[index], output_sizes[index], copy_offsets[index] = (
                    len(symbol),
                    len(symbol),
                    pos,
                )

        next_indices = np.searchsorted(starts, starts + input_sizes)
        is_applied = np.ones(len(starts), bool)
        next_unconsumed = 0
        for index in np.flatnonzero(next_indices > np.arange(len(starts)) + 1):
            if index >= next_unconsumed:
                next_unconsumed = next_indices[index]
                is_applied[index + 1 : next_unconsumed] = False

        output_sizes = output_sizes[is_applied]
        copy_offsets = copy_offsets[is_applied]
        gather_indices = np.repeat(
            copy_offsets - (np.cumsum(output_sizes) - output_sizes), output_sizes
        ) + np.arange(output_sizes.sum())
        return RewriteResult(
            np.concatenate([data, self._replacements])[gather_indices],
            starts[is_applied],
            output_sizes,
        )

    def _matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Traverse the trie from all start offsets at once, yielding matching rules from shortest to longest."""
        active = np.arange(len(starts))
        node = np.full(len(starts), self._offset[0])
        length = 0
        while len(active):
            byte = data[starts[active] + length]
            unit = node ^ byte
            label_matches = self._label[unit] == byte
            node = unit ^ self._offset[unit]
            length = length + 1
            is_full_match = label_matches & self._has_leaf[unit]
            yield active[is_full_match], length, self._value[node[is_full_match]]
            can_advance = label_matches & (starts[active] + length < len(data))
            active = active[can_advance]
            node = node[can_advance]


@dataclass(frozen=True)
class Normalizer:
    """Text normaliser configured with a model's optional character map and whitespace options."""

    character_map: CharacterMap | None
    add_dummy_space: bool
    remove_extra_spaces: bool
    escape_spaces: bool
    space_is_suffix: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each of its bytes, plus a final end offset."""
        data, starts, sizes = (
            self.character_map.rewrite(text)
            if self.character_map
            else _identity_rewrite(text)
        )
        offsets = np.repeat(starts.astype(np.int32), sizes)
        prefix_offset = 0
        if self.remove_extra_spaces and len(data):
            prefix_offset = starts[
                np.argmin((sizes == 1) & (np.resize(data, len(sizes)) == _SPACE))
            ]
            keep_mask = ~_find_extra_spaces(data, offsets)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if not text or (self.remove_extra_spaces and not len(data)):
            return b"", np.zeros(1, np.int32)

        space = SPACE_SYMBOL.encode() if self.escape_spaces else b" "
        normalized = data.tobytes().replace(b" ", space)
        offsets = np.append(
            np.repeat(offsets, 1 + (len(space) - 1) * (data == _SPACE)),
            np.int32(len(text)),
        )
        if self.add_dummy_space and not self.space_is_suffix:
            normalized = space + normalized
            offsets = np.concatenate(
                [np.full(len(space), prefix_offset, np.int32), offsets]
            )
        end = len(normalized)
        while self.remove_extra_spaces and normalized.endswith(space, 0, end):
            end -= len(space)
        normalized = normalized[:end]
        offsets = offsets[: end + 1]
        if self.add_dummy_space and self.space_is_suffix:
            normalized = normalized + space
            offsets = np.concatenate([offsets, offsets[-1:].repeat(len(space))])
        return normalized, offsets


def _identity_rewrite(text: bytes) -> RewriteResult:
    data = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return RewriteResult(data, starts, np.diff(starts, append=len(data)))


def _find_extra_spaces(data: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the leading spaces in each replacement that starts the text or follows another space."""
    is_space = data == _SPACE
    last_non_space = np.maximum.accumulate(np.where(is_space, -2, np.arange(len(data))))
    replacement_start = np.searchsorted(source_offsets, source_offsets)
    return is_space & (last_non_space < replacement_start - 1)
