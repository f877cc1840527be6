"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from coinassay.llm.queries import VOCABULARY_FILE
from coinassay.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder(resolve_tokenizer_path(VOCABULARY_FILE), end_id=2)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends EOS id 2."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    cache = {}

    def encode(text: str | None) -> list[int]:
        if text not in cache:
            cache[text] = [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                2,
            ]
        return cache[text]

    return encode


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd-corpus") / "documents.parquet")
    make_edge_case_documents(spark).write.parquet(path)
    return spark.read.parquet(path)
