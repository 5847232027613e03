import pytest

# Rows that every operator has to take: null and empty texts, blanks, repeated
# rows, a long text of one word, and columns whose names operators also use.
ODD_ROWS = [
    (1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, " \n\t ", None, None, 1), (4, "one", "en", "b", 1),
    (5, "one", "en", "b", 1), (5, "one", "en", "b", 1), (6, "word " * 3000, "de", None, 2), (7, "ÄÖ ß €", "de", "b", 3),
]
SCHEMA = "doc_id long, text string, lang string, source string, run int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
