"""Fixtures for the corpus tests."""

import pytest

from chartmill.llm.bpe import ByteLevelBpe


@pytest.fixture(scope="session")
def bpe(spark) -> ByteLevelBpe:
    """Load the BPE tokenizer with the default vocabulary from TOKENIZER_DIR."""
    return ByteLevelBpe(spark)
