"""Small tables that the tests make up, with the oddities real ones have."""

from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string"

# Texts invented for the tests.
TEXTS = ["The quick brown fox jumps over the lazy dog near the river bank today",
         "Der schnelle braune Fuchs springt heute über den faulen Hund am Fluss",
         "El rápido zorro marrón salta hoy sobre el perro perezoso junto al río"]

ROWS = [
    (1, TEXTS[0], "en", "a"), (2, TEXTS[0], "en", "b"), (3, TEXTS[1], "de", "a"), (3, TEXTS[1], "de", "a"),
    (3, TEXTS[2], "es", None), (4, None, None, "a"), (5, "", "en", "b"), (6, " \n\t ", None, None),
    (7, "word", "en", "c"), (None, TEXTS[0], "en", "a"), (None, None, None, None), (8, "12 345   ?!", "en", "c"),
    (9, "é漢字🙂 " * 40, "fr", "c"), (10, "x" * 3000, None, "c"), (11, "long text " * 30_000, "en", "a"),
]


def documents(spark, rows=ROWS):
    """``rows`` as documents, with further columns named like things the operators compute."""
    docs = spark.createDataFrame(rows, DOCS)
    return docs.select("*", *(F.lit(name).alias(name) for name in (
        "digest", "code", "row", "size", "copies", "kept", "features", "score", "word", "n", "doc", "target", "origin")))
