import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from smeltery.llm.tokens.vocabulary import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer():
    """Load the default vocabulary with the `tokenizers` library, as the reference for token IDs."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
