"""Flat, dictionary-encoded text batches, so that work runs once per distinct word rather than per occurrence."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to offsets: their cumulative sum with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``."""
    return offsets_from_sizes(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(offsets: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate each group of ``lists`` delimited by consecutive ``offsets``."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)


def filter_list_items(lists: pa.ListArray, mask: pa.BooleanArray) -> pa.ListArray:
    """Filter the items of each list using a boolean ``mask`` over the flattened items."""
    return to_list_array(
        offsets_from_sizes(to_numpy(mask))[list_offsets(lists)],
        lists.flatten().filter(mask),
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying if needed (as it is for booleans)."""
    return values.to_numpy(zero_copy_only=False)


def to_byte_buffer(
    texts: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and the offsets of the texts within it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_list_items(parts, pc.not_equal(parts.flatten(), ""))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded word lists: ``codes`` indexes ``vocabulary``, and ``offsets`` delimits each text's codes."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode the strings in ``lists``."""
        encoded = lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), list_offsets(lists))

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def total(self, values_by_code: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        values = (
            to_numpy(values_by_code)
            if isinstance(values_by_code, pa.Array)
            else values_by_code
        )
        return np.bincount(self.owners, values[self.codes], len(self.sizes))

    def frequencies(self) -> tuple["Words", np.ndarray]:
        """Return each text's distinct words and their term frequencies."""
        packed_keys, counts = np.unique(
            self.owners << 32 | self.codes, return_counts=True
        )
        offsets = np.searchsorted(packed_keys, np.arange(len(self.offsets)) << 32)
        return Words(self.vocabulary, packed_keys.astype(np.int32), offsets), counts

    def replaced(self, lists_by_code: pa.ListArray) -> pa.ListArray:
        """Map each word to the list given for its vocabulary entry, and concatenate the results per text."""
        return concat_lists(self.offsets, lists_by_code.take(self.codes))
