"""Tokenizer directory fixture and a deterministic Hypothesis profile."""

import os

import pytest
from hypothesis import settings

settings.register_profile(
    "repeatable", derandomize=True, deadline=None, database=None, max_examples=200
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder with the vocabularies"
    )
