"""Byte-level BPE from a table of ranks, run by sentencepiece.

Byte-level BPE keeps merging the two neighbours whose concatenation has the lowest rank, and sentencepiece
those whose concatenation has the highest score. So a sentencepiece model gives the same ids if its pieces
are the tokens, with a letter standing for each byte, and their scores are the negated ranks.
"""

import base64
import struct
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from caregraph.llm.batches import apply_arrow_udf, broadcast_value, apply_text_udf
from caregraph.llm.segments import BYTE_LEVEL_PATTERN, SegmentCache
from caregraph.llm.words import (
    to_list_array,
    from_byte_buffer,
    concat_lists,
    list_offsets,
    to_byte_buffer,
    offsets_from_sizes,
)

# Byte b is written as U+0100 + b. These are all letters, to which sentencepiece gives no special meaning.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_CHAR.items()}

# Field numbers and values of sentencepiece's model message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN_PIECE = 2
_MODEL_TYPE, _BPE_MODEL = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Scores are 32-bit floats, which hold whole numbers exactly up to here.
_MAX_RANK = 2**24
_LISTS_PER_DECODE = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a local ``.tiktoken`` file, which has a Base64 token and its rank on each line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Encodes and decodes columns. Each match of ``pattern`` is encoded separately, and no token is special.

    Both directions work row by row, so repeated rows, other columns and empty tables need no care.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
        # Shared separately, so that a worker which only decodes does not hold on to the encoder's memo.
        codec = _Codec(build_sentencepiece_model(ranks), pattern)
        self._encoder = broadcast_value(codec)
        self._decoder = broadcast_value(codec)

    def encode(self, text: Column | str) -> Column:
        """The ids of the whole text, however long; none for an empty or null one."""
        encoder = self._encoder
        return apply_text_udf(
            lambda texts: encoder.value.encode(texts), "array<int>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for, which need not be UTF-8. Nulls and unknown ids stand for no bytes."""
        decoder = self._decoder
        return apply_arrow_udf(lambda lists: decoder.value.decode(lists), "binary", ids)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """The serialized BPE model: the tokens in the order of their ranks, and no normalization at all."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank <= _MAX_RANK for rank in ranks.values()
    ):
        raise ValueError(f"ranks must be distinct and lie from 0 to {_MAX_RANK}")
    pieces = [
        _encode_proto_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_proto_field(_PIECE_SCORE, -float(ranks[token]))
        for token in sorted(filter(None, ranks), key=ranks.get)
    ]
    pieces.append(
        _encode_proto_field(_PIECE_TEXT, b"<unk>")
        + _encode_proto_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    switched_off = (
        _encode_proto_field(option, 0)
        for option in (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
    )
    return (
        b"".join(_encode_proto_field(_PIECES, piece) for piece in pieces)
        + _encode_proto_field(
            _TRAINER_SPEC, _encode_proto_field(_MODEL_TYPE, _BPE_MODEL)
        )
        + _encode_proto_field(
            _NORMALIZER_SPEC,
            _encode_proto_field(_NORMALIZER_NAME, b"identity") + b"".join(switched_off),
        )
    )


def _encode_proto_field(number: int, value: bytes | float | int) -> bytes:
    """One field in the wire format of protocol buffers."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


class _Codec:
    """The workers' side, which is built from the serialized model on first use."""

    def __init__(self, model: bytes, pattern: str):
        self._model = model
        self._pattern = pattern

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return self._memo.apply(texts)

    def decode(self, lists: pa.ListArray) -> pa.BinaryArray:
        parts = (
            lists[first : first + _LISTS_PER_DECODE]
            for first in range(0, len(lists), _LISTS_PER_DECODE)
        )
        return pa.concat_arrays([self._decode_part(part) for part in parts])

    def _decode_part(self, lists: pa.ListArray) -> pa.BinaryArray:
        ids = lists.flatten().fill_null(-1).to_numpy()
        unknown = len(self._tokens) - 1
        content, offsets = to_byte_buffer(
            self._tokens.take(np.where((ids < 0) | (ids > unknown), unknown, ids))
        )
        return from_byte_buffer(content, offsets[list_offsets(lists)], pa.binary())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _piece_numbers(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(number): number
            for number in range(self._processor.unk_id())
        }

    @cached_property
    def _ranks(self) -> np.ndarray:
        return np.array(
            [
                -self._processor.get_score(number)
                for number in self._piece_numbers.values()
            ],
            np.int32,
        )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """The bytes of each rank, and an empty entry at the end."""
        by_rank = dict(
            zip(
                self._ranks.tolist(),
                map(_piece_to_token, self._piece_numbers),
                strict=True,
            )
        )
        return pa.array(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 2)], pa.binary()
        )

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(
            self._encode_segments,
            pa.int32(),
            may_cut=self._pattern == BYTE_LEVEL_PATTERN,
        )

    @cached_property
    def _splitter(self) -> Split:
        """Engines differ in their Unicode version. This one takes the same characters for letters as tiktoken."""
        return Split(Regex(self._pattern), "removed", invert=True)

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        matches = list(map(self._splitter.pre_tokenize_str, segments))
        pretokens = [
            _token_to_piece(match.encode()) for found in matches for match, _ in found
        ]
        merged = self._processor.encode(pretokens, num_threads=1)

        # A pre-token that is a token stays whole, even if no chain of merges leads to it.
        whole = self._piece_numbers
        numbers = [
            [whole[text]] if text in whole else found
            for text, found in zip(pretokens, merged, strict=True)
        ]
        pieces = concat_lists(
            offsets_from_sizes(list(map(len, matches))),
            pa.array(numbers, pa.list_(pa.int32())),
        )
        return to_list_array(
            list_offsets(pieces), self._ranks[pieces.flatten().to_numpy()]
        )
