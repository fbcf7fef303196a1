import os

import pytest

from estate_audit.llm.byte_bpe import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of vocabulary files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir: str) -> Vocabulary:
    return Vocabulary.from_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def small_corpus(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_corpus(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_corpus(data_root: str) -> str:
    return f"{data_root}/sf0.1"
