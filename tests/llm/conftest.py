import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Small invented documents: nulls, empty and very long texts, ties, repeated rows and clashing column names."""
    long_text = " ".join(f"word{i % 977} and-more" for i in range(40_000))
    rows = [
        (1, "A plain text of some words, and a few more of them.", "en", "a", 1),
        (2, "A plain text of some words,  and a few more\nof them.", "en", "b", 2),
        (2, "A plain text of some words,  and a few more\nof them.", "en", "b", 2),
        (3, None, None, None, None),
        (4, "", "en", "a", 4),
        (5, " \t\n", None, "b", 5),
        (6, long_text, "en", None, 6),
        (7, "naïve café – 日本語 ▁ \x00 <|endoftext|>", "fr", "c", 7),
        (None, "A text without an id.", "en", "a", 8),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")
