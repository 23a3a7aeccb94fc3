"""Shared fixtures for the corpus tests."""

import pytest

from lanescope.llm.blocks import BLOCK_BYTES_CONFIG_KEY
from lanescope.llm.bpe import BytePairCodec


@pytest.fixture
def many_blocks(configure):
    """Lower the block size so that even a small corpus is split into many blocks and shards."""
    configure(BLOCK_BYTES_CONFIG_KEY, "4000")


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec()
