"""Fixtures for the test tokenizer and a reference encoder to compare against."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from starloom.llm.defaults import TOKENIZER_FILE
from starloom.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
