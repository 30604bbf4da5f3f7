import pytest
from pyspark.sql import Row

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, pos int, kept string"

# Made-up texts: NULL, empty, blank, repeated, long, accented and broken ones, and near copies.
WORDS = "the river ran past an old mill where nobody had ground corn since the war and the wheel stood still".split()
LONG = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] + str(i % 911) for i in range(4000))
LINE = "All rights to this made-up line of more than forty characters are reserved."
BODY = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 4))
TEXTS = [
    None, "", " \t\n", "one", "One two three", "one two three", "a b c d", BODY, BODY.upper(), BODY + " tail", BODY, LONG,
    *[f"{LINE}\nown {i} text\n  {LINE.upper()} \n\n" for i in range(6)],
    "é è ü ß\n" * 3, "x" * 5000, "  odd \x85 space \x1c here", "#*$ %&| <> " * 30, "to be or not to be " * 40,
]


@pytest.fixture(scope="session")
def odd_rows():
    """Texts with ids; the last two rows repeat others, once with the same id."""
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    return [*rows, (100, TEXTS[7]), rows[8]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """A documents table with NULLs and with extra columns named like the operators' own."""
    full = [Row(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", None, "x", i, None) for i, t in odd_rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
