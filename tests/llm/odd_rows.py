"""Rows that every corpus operator must take: null, empty and very long texts, repeats, and columns with clashing names."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, row string, value string, word string"


def odd_docs(spark, texts):
    """Documents with the given texts and with nulls or clashing names in all other columns, from id 1 on."""
    return spark.createDataFrame([(i, t, None, None, None, None, "row", "x", None) for i, t in enumerate(texts, 1)], SCHEMA)


def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
