"""Segment-level caching, so that each distinct text segment is tokenized only once.

Subword tokenizers pre-tokenize text with a regex and never merge across its matches. A text can therefore
be split at any guaranteed match boundary and its segments tokenized independently. Most segments are words
the task has already seen, so caching is many times faster and produces identical output.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caregraph.llm.words import (
    Words,
    to_list_array,
    to_numpy,
    from_byte_buffer,
    to_byte_buffer,
)

# Pre-tokenization patterns of byte-level and word-level BPE. The split points used here are safe for both.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Each slice requires a full scan of the cache, so tokenization uses larger slices than other operations.
TOKENIZING_SLICE_BYTES = 8 * 2**20
MAX_CACHE_BYTES = 48 * 2**20
_SEGMENTS_PER_CALL = 2**13


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE = _byte_mask(string.whitespace.encode())
# Brackets, pipes and underscores are excluded because they appear in added tokens.
_SPACE_OR_PUNCTUATION = _SPACE | _byte_mask(b'!"#$%&()*+,-./:;=?@')
_LETTER = _byte_mask(string.ascii_letters.encode())
_VISIBLE_ASCII = _byte_mask(range(0x21, 0x7F))
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE_UTF8_LEAD = _byte_mask(range(0xC3, 0xE0))


def split_segments(texts: pa.StringArray) -> pa.ListArray:
    """Split texts where whitespace follows a visible character and where punctuation follows a letter.

    A single line feed between visible characters is also split from the text that follows it.
    """
    buffer, offsets = to_byte_buffer(texts)
    positions = np.flatnonzero(_SPACE_OR_PUNCTUATION[buffer])
    prev_byte = buffer.take(positions - 1, mode="clip")
    second_prev_byte = buffer.take(positions - 2, mode="clip")
    positions = positions[
        np.where(
            _SPACE[buffer[positions]],
            _VISIBLE_ASCII[prev_byte] | _VISIBLE_UTF8_LEAD[second_prev_byte],
            _LETTER[prev_byte],
        )
    ]
    line_starts = positions[buffer[positions] == ord("\n")] + 1
    line_starts = line_starts[
        (_VISIBLE_ASCII | _VISIBLE_UTF8_LEAD)[buffer.take(line_starts, mode="clip")]
    ]
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[positions] = is_boundary[line_starts] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, offsets),
        from_byte_buffer(buffer, boundaries, pa.string()),
    )


class SegmentCache:
    """Memoizes ``compute``, which returns a list of ``item_type`` per string, at the segment level.

    If ``may_cut`` is false, each text is treated as one segment. The cache is capped at roughly ``max_bytes``.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.ListArray],
        item_type: pa.DataType,
        may_cut: bool,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._may_cut = may_cut
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(item_type))

    def apply(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the concatenated segment results for each text."""
        segments, results = self.look_up(texts)
        return segments.replaced(results)

    def look_up(self, texts: pa.StringArray) -> tuple[Words, pa.ListArray]:
        """Return the texts' segments and the result for each distinct segment, computing any cache misses."""
        segments = Words.of(
            split_segments(texts)
            if self._may_cut
            else to_list_array(np.arange(len(texts) + 1), texts)
        )
        codes = pc.index_in(self._segments, value_set=segments.vocabulary)
        cache_indices = np.full(len(segments.vocabulary), -1)
        cache_indices[codes.drop_null().to_numpy()] = np.flatnonzero(
            to_numpy(codes.is_valid())
        )

        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._segments) + np.arange(is_miss.sum())
        self._remember(segments.vocabulary.filter(is_miss))
        results = self._results.take(cache_indices)
        self._forget_excess()
        return segments, results

    def _remember(self, new_segments: pa.StringArray) -> None:
        chunks = (
            new_segments[start : start + _SEGMENTS_PER_CALL]
            for start in range(0, len(new_segments), _SEGMENTS_PER_CALL)
        )
        self._results = pa.concat_arrays(
            [self._results, *(self._compute(chunk.to_pylist()) for chunk in chunks)]
        )
        self._segments = pa.concat_arrays([self._segments, new_segments])

    def _forget_excess(self) -> None:
        """Evict entries until the cache fits, newest first, since frequent segments tend to be cached early."""
        while (
            len(self._segments)
            and self._segments.nbytes + self._results.nbytes > self._max_bytes
        ):
            n_retained = len(self._segments) * 7 // 8
            self._segments, self._results = (
                self._segments[:n_retained],
                self._results[:n_retained],
            )
