"""Fixture for the tokenizer directory."""

import os

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
