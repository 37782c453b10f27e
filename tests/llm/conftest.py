import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names clash with those that operators use inside."""

    def make(texts, first=0):
        rows = [(i, t, "key", 1, "digest") for i, t in enumerate(texts, first)]
        return spark.createDataFrame(rows, "doc_id long, text string, key string, length int, digest string")

    return make
