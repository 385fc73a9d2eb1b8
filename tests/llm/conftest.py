"""A tokenizer for the tests of token ids, from the folder named by TOKENIZER_DIR."""

from __future__ import annotations

import pytest

from rxledger.llm.tokens import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return default_tokenizer()
