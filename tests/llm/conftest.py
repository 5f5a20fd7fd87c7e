import os

import pytest
from sentencepiece import SentencePieceProcessor

from threatlens.llm.bpe import BpeTokenizer


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files.")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> BpeTokenizer:
    return BpeTokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file):
    return pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def library_pieces(tokenizer_file) -> SentencePieceProcessor:
    tokenizer_dir = os.path.dirname(tokenizer_file)
    return SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    )
