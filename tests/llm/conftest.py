"""Shared fixtures for the reference tokenizers."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagloom.llm.common import get_tokenizer_path
from tagloom.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to token IDs with the tokenizers library."""
    names = BYTE_TOKENIZER, WORD_TOKENIZER
    tokenizers = {name: Tokenizer.from_file(get_tokenizer_path(name)) for name in names}

    def encode(name: str, text: str | None) -> list[int]:
        return tokenizers[name].encode(text or "", add_special_tokens=False).ids

    return encode
