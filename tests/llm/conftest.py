import os

import pytest

# Rows for the odd cases that every operator defines: nulls, empty and blank texts, ties and repeated rows.
ODD_TEXTS = [None, "", " \n\t", "a", "a b c", "a b c"]


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents frame, with a column whose name an operator also uses."""
    def make(texts, **columns):
        rows = [(i, t, columns.get("source", ["s"] * len(texts))[i], "clash") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string")
    return make
