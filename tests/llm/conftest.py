"""Corpus and tokenizer fixtures, configured through environment variables."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rookery.llm.tokenizing import DEFAULT_TOKENIZER


def _folder(env_var: str) -> Path:
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(_folder("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return _folder("TOKENIZER_DIR")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
