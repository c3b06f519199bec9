"""Fixtures for public tokenizers: the wrapper under test and the reference implementation."""

import pytest
import tokenizers

from cursorsift.llm.tokenizing import Tokenizer, tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="session")
def word_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path("word_bpe_49k.json")
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
