import os

import pytest

from tripflow.llm.tokens import tokenizer_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts; ids count from 0."""
    def make(texts, langs=None, sources=None):
        rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "s"), len(t or ""))
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def table_sets(data_dir) -> list[str]:
    """Two small folders of tables, the second with nulls and repeats."""
    return [os.path.join(data_dir, name) for name in ("sf0.001", "odd")]


#: Texts made up to be awkward: null, empty, blank, wide white space, very long.
ODD_TEXTS = [None, "", "   ", "a", "word", "two  spaces\n and\ttabs ", "née 日本 🙂 x　y",
             "the end<|endoftext|> of  it", "ab " * 30_000, "same text here for both of them",
             "same text here for both of them", "$$$ ### 123"]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    return ODD_TEXTS
