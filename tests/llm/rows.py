"""Small documents made up for the tests, odd ones included."""

SCHEMA = "doc_id long, text string, n_words string, score string, piece string"

GOOD = "The river carried small boats past the old mill while children watched from the wooden bridge. "


def documents(spark, texts):
    """Documents numbered from 0, with extra columns named like results."""
    return spark.createDataFrame([(n, text, "x", "y", "z") for n, text in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """Null, empty, blank and very long texts, a repeated row and a row without an id."""
    texts = [None, "", " \n\t ", "one", "one two three four five", GOOD * 3000, GOOD * 5, GOOD * 5 + "End", "A b é́ \U0001f600"]
    docs = documents(spark, texts)
    extra = spark.createDataFrame([(6, GOOD * 5, "x", "y", "z"), (None, "no id here", "x", "y", "z")], SCHEMA)
    return docs.union(extra)
