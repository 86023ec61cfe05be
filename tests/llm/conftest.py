import pytest
from tokenizers import Tokenizer

from gridmatch.llm.bpe_vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to reference token IDs with `tokenizers`."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
