"""Small made-up documents with odd rows: nulls, empty and long texts, repeats and extra columns."""

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, digest string, row int"
WORDS = "alder birch cedar dogwood elm fir gingko hazel ironwood juniper".split()


def passage(seed: int, words: int) -> str:
    return " ".join(f"{WORDS[(seed * 7 + i * i) % 10]}{(seed + i * seed) % 97}" for i in range(words))


@pytest.fixture(scope="session")
def rows():
    shared = passage(99, 90)
    texts = [None, "", "  \n", "Elm", "elm ", "a" * 30_000, passage(3, 4000), *(passage(n % 12, 60) for n in range(30)),
             *(f"{passage(n, 20)} {shared}\n{passage(n + 50, 30)}" for n in range(20, 26)), "naïve İ Σς 中文  x\t y <|endoftext|> ź"]
    found = [(n, text, None if n % 11 == 0 else f"s{n % 4}", "en", "x", n) for n, text in enumerate(texts)]
    return [*found, found[9], (None, "no id", "s1", None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
