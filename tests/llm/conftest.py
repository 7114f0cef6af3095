"""Fixtures for the public BPE vocabulary and its tiktoken reference tokenizers."""

import pytest
import tiktoken

from erstwhile.llm import bpe


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="session")
def tokenize(vocabulary):
    return _tiktoken_encoder(vocabulary.ranks, vocabulary.pattern)


@pytest.fixture(scope="session")
def tokenize_word(vocabulary):
    return _tiktoken_encoder(vocabulary.ranks, r"[\s\S]+")


def _tiktoken_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
