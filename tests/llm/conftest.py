import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, blanks, copies, a repeated row, a very long text and clashing columns."""
    long = " ".join(f"w{i * i % 7919}" for i in range(30_000))
    rows = [
        (5, "one  two\tthree four", "a"),
        (3, "one two three four", "b"),
        (9, None, None),
        (7, "", "c"),
        (8, " \n ", "c"),
        (1, long, "d"),
        (2, "Größe 漢字 🙂 don't  stop\r\nnow", "e"),
        (2, "Größe 漢字 🙂 don't  stop\r\nnow", "e"),
        (4, "x" * 3000, "f"),
        (6, long + " end", "g"),
    ]
    return spark.createDataFrame([(*r, 1, 2, True) for r in rows], "doc_id long, text string, source string, count int, simhash int, kept boolean")
