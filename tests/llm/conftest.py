import pytest
from tokenizers import Tokenizer

from nextstop.llm import queries
from nextstop.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture
def encoder():
    return queries.default_encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """A reference encoder that gets a full text's token IDs directly from the tokenizer library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
