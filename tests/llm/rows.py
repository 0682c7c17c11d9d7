"""Small tables for the tests of text operations; all texts are made up."""

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, size int, score string, "
             "row int, removed string, repetition int, label int, count int")


def documents(spark, texts, first=0, sources=None):
    """A documents table with further columns whose names operators use themselves."""
    rows = [(first + i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 7, "x", 1, "r", 5, 2, 3)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [None, "", " \t\n ", "word", "word", "Ünï cödé 😀 text,   with odd blanks\r\nand lines",
       "long " * 60_000, "x" * 200_000, "\n\n\n", "tab\tand\x0bfeed\x0c here", "end"]


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, ties and repeated rows."""
    docs = documents(spark, ODD)
    return docs.union(docs.limit(4)).union(spark.createDataFrame([(None,) * 12], DOCUMENTS))
