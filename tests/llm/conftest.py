import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from orderly.llm.tokens import default_tokenizer

    return default_tokenizer()


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a table of documents from {id: text}, with columns whose names the operators use themselves."""
    def make(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(k, t, "x", 1.5) for k, t in rows], "doc_id long, text string, id string, part double")

    return make


#: Invented texts: null, empty, blank, copies up to letter case, unusual white space, a very long word and text.
ODD = {1: None, 2: "", 3: "  \n\t ", 4: "Some words here, and there", 5: "some WORDS here, and there", 6: "Some words here, and there!",
       7: "é É ß  　x\x1c", 8: "x" * 5000, 9: "many words " * 3000, 10: "many words " * 3000 + "end", 11: "Many words " * 3000,
       12: "Ünï wörds", 13: "ünï wörds", 14: "don't stop<|endoftext|> 12,5²!! \n\n new", 15: "a" * 256, 16: "a" * 256, 17: "a" * 257}


@pytest.fixture
def odd():
    return dict(ODD)
