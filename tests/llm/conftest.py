import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("odd corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("empty-corpus"), empty=True)


@pytest.fixture(scope="session")
def encode():
    """Reference encoder that returns the ``tokenizers`` library's token ids for a full text."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
