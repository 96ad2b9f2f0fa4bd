import random

import pytest

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo xu".split()


@pytest.fixture(scope="session")
def make_text():
    """Invented prose: ``make_text(seed, words)`` always gives the same text."""

    def make(seed: int, words: int) -> str:
        chosen = random.Random(seed)
        return " ".join("".join(chosen.choices(SYLLABLES, k=chosen.randint(1, 4))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, make_text):
    """Made-up documents with NULLs, empty and long texts, repeated rows, copies and clashing column names."""
    long = make_text(1, 9000)
    rows = [
        (0, make_text(2, 80)),
        (1, make_text(2, 80)),
        (1, make_text(2, 80)),
        (2, make_text(2, 79) + " other"),
        (3, None),
        (4, ""),
        (None, "no id here"),
        (None, None),
        (5, "x" * 40_000),
        (6, long),
        (7, "!?. \n\t"),
        (8, "世界 " * 30 + "🙂 é"),
        (9, make_text(3, 60) + " " + make_text(2, 80)),
        (20, "no id here"),
    ]
    extra = [(i, t, "s" if i and i % 2 else None, len(t) if t else None, i, "kept", 1.5, "x", 7) for i, t in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, source string, n_chars long, row_hash int, others string, score double, digest string, shard int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
