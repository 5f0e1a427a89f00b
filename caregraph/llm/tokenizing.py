"""Encode Spark text columns as token ids using a ``tokenizers`` JSON file."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from caregraph.llm.batches import apply_arrow_udf, broadcast_value, apply_text_udf
from caregraph.llm.segments import (
    TOKENIZING_SLICE_BYTES,
    WORD_LEVEL_PATTERN,
    SegmentCache,
    split_segments,
)
from caregraph.llm.words import Words, to_list_array, from_byte_buffer, list_offsets

# Sentinel for any added token in a list of pre-tokens. A real pre-token is never empty.
_ADDED_TOKEN = ""

# Tokenizer pipeline steps that process the two sides of a segment boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LOCAL_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_LEVEL_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False}


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def encode_text(
    text: Column | str, tokenizer_file: str, end_id: int | None = None
) -> Column:
    """Return the ``tokenizers`` ids for the full text, adding no special tokens, followed by ``end_id`` if given.

    Null text is treated as empty. No truncation or padding is applied. Only the driver needs access to the file.
    """
    tokenizer = broadcast_value(BatchTokenizer.from_file(tokenizer_file))

    def encode(texts: pa.StringArray) -> pa.ListArray:
        return tokenizer.value.encode(texts, end_id)

    return apply_text_udf(encode, "array<int>", text, TOKENIZING_SLICE_BYTES)


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers. A null array produces empty bytes."""

    def pack(id_lists: pa.ListArray) -> pa.BinaryArray:
        flat_ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        return from_byte_buffer(
            flat_ids, flat_ids.itemsize * list_offsets(id_lists), pa.binary()
        )

    return apply_arrow_udf(pack, "binary", ids)


class BatchTokenizer:
    """A tokenizer for batches of texts, serialized to executors as JSON and initialized lazily there."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        added_tokens_by_length = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile(
            "|".join(map(re.escape, added_tokens_by_length)) or "(?!)"
        )
        self._has_plain_added_tokens = _has_plain_added_tokens(config)
        self._may_cut = _may_cut(config)

    @classmethod
    def from_file(cls, path: str) -> "BatchTokenizer":
        """Load a tokenizer from a local JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.StringArray, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id`` if given."""
        ids = self._id_memo.apply(texts)
        if end_id is None:
            return ids
        offsets = list_offsets(ids)
        return to_list_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
        )

    def pretokens(self, texts: pa.StringArray) -> Words:
        """Return each text's pre-tokens: the normalized spans that the model tokenizes independently."""
        if not self._has_plain_added_tokens:
            raise ValueError(
                "pre-tokens are only defined if all added tokens are matched as they are written"
            )
        segments, segment_pretokens = self._pretoken_memo.look_up(texts)
        dict_encoded = Words.of(segment_pretokens)
        codes = segments.replaced(
            to_list_array(dict_encoded.offsets, dict_encoded.codes)
        )
        return Words(
            dict_encoded.vocabulary, codes.flatten().to_numpy(), list_offsets(codes)
        )

    def count_pieces(self, pretokens: pa.StringArray) -> pa.Int32Array:
        """Count the subword pieces in each pre-token returned by :meth:`pretokens`."""
        tokenize = self._library.model.tokenize
        counts = [
            1 if pretoken == _ADDED_TOKEN else len(tokenize(pretoken))
            for pretoken in pretokens.to_pylist()
        ]
        return pa.array(counts, pa.int32())

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _id_memo(self) -> SegmentCache:
        return SegmentCache(self._encode_segments, pa.int32(), self._may_cut)

    @cached_property
    def _pretoken_memo(self) -> SegmentCache:
        return SegmentCache(self._split_segments, pa.string(), self._may_cut)

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        tokenizer = self._library
        tokenize = self._library.model.tokenize

        def encode_segment(segment: str) -> list[int]:
            if word := self._as_word(segment):
                return [piece.id for piece in tokenize(word)]
            return tokenizer.encode(segment, add_special_tokens=False).ids

        return pa.array(map(encode_segment, segments), pa.list_(pa.int32()))

    def _split_segments(self, segments: list[str]) -> pa.ListArray:
        segment_pretokens = (
            [word] if (word := self._as_word(segment)) else self._split(segment)
            for segment in segments
        )
        return pa.array(segment_pretokens, pa.list_(pa.string()))

    def _split(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        parts = self._added.split(text)
        pretokens = [_ADDED_TOKEN] * (len(parts) - 1)
        for part in filter(
            None, map(normalizer.normalize_str, parts) if normalizer else parts
        ):
            pretokens += (
                [pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(part)]
                if pre_tokenizer
                else [part]
            )
        return pretokens

    def _as_word(self, segment: str) -> str | None:
        """Return the single pre-token of an alphabetic segment, or None if this fast path does not apply.

        For such segments, the library's pre-tokenization costs more than the subword tokenization itself.
        """
        if (
            self._may_cut
            and segment.removeprefix(" ").isalpha()
            and is_normalized("NFC", segment)
        ):
            word = segment.translate(self._spellings)
            if _Spellings.IRREGULAR not in word and not self._added.search(segment):
                return word
        return None

    @cached_property
    def _spellings(self) -> "_Spellings":
        return _Spellings(self._split)


class _Spellings(dict[int, str]):
    """Translation table from a letter or leading space to its pre-token form, computed once per character."""

    IRREGULAR = "\n"

    def __init__(self, pre_tokenize: Callable[[str], list[str]]):
        self._split = pre_tokenize

    def __missing__(self, code: int) -> str:
        prefix = "" if chr(code) == " " else "a"
        first, *rest = self._split(f"{prefix}{chr(code)}a")
        self[code] = (
            self.IRREGULAR if rest or first == _ADDED_TOKEN else first[len(prefix) : -1]
        )
        return self[code]


def _has_plain_added_tokens(config: dict) -> bool:
    """Check that all added tokens match verbatim at any position, without stripping adjacent whitespace."""
    options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    return not any(
        token[option] for token in config["added_tokens"] for option in options
    )


def _may_cut(config: dict) -> bool:
    """Check whether encoding segment by segment is known to produce the same ids as encoding the full text."""

    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, *templates: dict) -> bool:
        return any(
            all(step.get(key) == value for key, value in template.items())
            for template in templates
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.string()
    )
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], *_LOCAL_PRE_TOKENIZERS)
        and all(matches_any(step, _BYTE_LEVEL_CONFIG) for step in pre_tokenizers[1:])
        and all(
            matches_any(step, *_LOCAL_NORMALIZERS)
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and _has_plain_added_tokens(config)
        and len(split_segments(added_tokens).flatten()) == len(added_tokens)
        and not config["model"].get("dropout")
    )
