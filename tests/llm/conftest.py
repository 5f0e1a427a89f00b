"""Fixtures for tokenizer files and reference encoders from the ``tokenizers`` and ``tiktoken`` libraries."""

import base64
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from caregraph.llm.segments import BYTE_LEVEL_PATTERN
from caregraph.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def byte_level_file(tokenizer_dir: str) -> str:
    return tokenizer_path("byte_bpe_50k.json", tokenizer_dir)


@pytest.fixture(scope="session")
def word_level_file(tokenizer_dir: str) -> str:
    return tokenizer_path("word_bpe_49k.json", tokenizer_dir)


@pytest.fixture(scope="session")
def ranks_file(tokenizer_dir: str) -> str:
    return tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)


@pytest.fixture(scope="session", params=["byte_level_file", "word_level_file"])
def tokenizer_file(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Return a function that encodes a full text to token ids using the given tokenizer file."""
    load_tokenizer = cache(Tokenizer.from_file)
    return (
        lambda path, text: load_tokenizer(path)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="session")
def tiktoken_ids(ranks_file: str) -> Callable[[str | None], list[int]]:
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
