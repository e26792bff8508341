"""Pretrained vocabulary fixtures for tests that compare against reference tokenizers."""

import os

import pytest
import tiktoken

from tallyframe.llm import bpe, recipe
from tallyframe.llm.vocabularies import TOKENIZER_DIR_ENV_VAR


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.fail(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder of the vocabularies",
            pytrace=False,
        )
    return os.environ[TOKENIZER_DIR_ENV_VAR]


@pytest.fixture(scope="session")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    return recipe.load_bpe_ranks(tokenizer_dir)


@pytest.fixture(scope="session")
def published_bpe(ranks) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
