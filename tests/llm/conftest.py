"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from crosspaths.llm.stages import load_default_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_default_tokenizer(spark)
