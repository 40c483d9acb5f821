"""Vectorised tokenisation of text blocks into flat arrays, avoiding per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bestiary.llm.arrays import (
    GOLDEN,
    strings_to_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    strings_from_buffers,
)

_SPACE = np.uint8(ord(" "))
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Sized so that a chunk's working arrays fit in the CPU cache.
_WORDS_PER_CHUNK = 32 * 1024


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace, indexed consecutively across all texts in a block.

    ``data`` holds each word followed by one space. Word ``i`` starts at byte ``bounds[i]``, and
    text ``t`` spans words ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = False) -> "Words":
        """Tokenise texts, treating nulls as empty. ``lower`` lowercases ASCII letters only."""
        raw, offsets = strings_to_buffers(texts.cast(pa.large_binary()).fill_null(b""))
        raw = np.insert(raw, offsets[1:], _SPACE)
        offsets = offsets + np.arange(len(offsets))
        if lower:
            raw += (raw - np.uint8(ord("A")) < 26) * np.uint8(32)
        raw[raw - np.uint8(ord("\t")) < 5] = _SPACE
        is_space = raw == _SPACE
        extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
        return cls._of_spaced(
            np.delete(raw, extra_spaces),
            offsets - np.searchsorted(extra_spaces, offsets),
        )

    @classmethod
    def of_phrases(cls, phrases: pa.Array) -> "Words":
        """Tokenise strings produced by :meth:`phrases`."""
        return cls._of_spaced(*strings_to_buffers(phrases))

    @classmethod
    def _of_spaced(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        bounds = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(data, bounds, np.searchsorted(bounds, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word of every sliding window of ``width`` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.first[:-1], n_windows
        )

    def texts(self) -> pa.Array:
        """Return each text as a single string, with a space after each word."""
        return strings_from_buffers(self.data, self.bounds[self.first])

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return word spans as strings, with a space after each word. Spans may overlap."""
        spans = self.between(self.bounds[starts], self.bounds[starts + lengths])
        return pa.array(spans, pa.large_binary(), size=len(starts))

    def between(
        self, start_offsets: np.ndarray, end_offsets: np.ndarray
    ) -> Iterator[bytes]:
        """Lazily iterate over the slices of ``data`` between the given byte offsets."""
        return map(
            self.data.tobytes().__getitem__,
            map(slice, memoryview(start_offsets), memoryview(end_offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = np.empty(self.first[-1], np.uint64)
        for start in range(0, len(hashes), _WORDS_PER_CHUNK):
            stop = start + _WORDS_PER_CHUNK
            hashes[start:stop] = _hash_words(uint64_view, self.bounds[start : stop + 1])
        return hashes


def _hash_words(uint64_view: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, sizes = bounds[:-1], np.diff(bounds)
    hashes = mix64(uint64_view[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)])

    long_words = np.flatnonzero(sizes > 8)
    n_tail_parts = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_parts)
    offsets = 8 * concat_ranges(1, n_tail_parts)
    tail_parts = (
        uint64_view[starts[word_indices] + offsets]
        & _PREFIX_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(tail_parts) + offsets.astype(np.uint64)),
        lengths_to_offsets(n_tail_parts)[:-1],
    )
    return hashes


def sequence_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of ``width`` consecutive words."""
    n_sequences = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_sequences].copy()
    for step in range(1, width):
        hashes *= GOLDEN
        hashes += word_hashes[step : step + n_sequences]
    return hashes
