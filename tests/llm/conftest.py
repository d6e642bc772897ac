import os

import pytest
from pyspark.sql import types as T

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made up for the tests: NULL, empty, blank, repeated, very long and odd texts.
TEXTS = [None, "", " \n\t", "same words here twice", "same words here twice", "x", "a" * 30_000, "word " * 9_000]
TEXTS += ["naïve ½ 字 😀\x85 it's <|endoftext|> 12", "Line one.\nLine two, with more words than that.", "\x1c é"]


@pytest.fixture
def documents(spark):
    """Rows with every odd text, a NULL id, NULL sources and extra columns named like the operators' own."""
    schema = T.StructType.fromDDL("doc_id long, text string, lang string, source string, n_chars long, ids string, score int, shard string, word string")
    rows = [(n, t, "en", "a/b.txt", 1, "x", 1, "y", "z") for n, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None, None, None)], schema)


@pytest.fixture
def no_documents(documents):
    return documents.where("false")


@pytest.fixture
def tokenizer_path():
    return TOKENIZER
