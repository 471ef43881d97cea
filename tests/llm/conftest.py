import pytest
import tiktoken

from pricesieve.llm.byte_bpe import SPLIT_PATTERN
from pricesieve.llm.queries import BYTE_VOCABULARY
from pricesieve.llm.vocabularies import read_ranks, resolve_vocabulary_path


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def expected_ids(ranks):
    """Return a function that encodes text into reference token IDs with tiktoken."""
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
