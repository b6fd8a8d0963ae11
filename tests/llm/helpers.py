"""Small document tables for the corpus tests. All texts are made up for them."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed, n_words, n_distinct=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def odd_rows():
    """Nulls, blanks, repeated rows, copies, one very long text and every ASCII white space."""
    long = prose(1, 60_000)
    return [(None, prose(2, 40)), (1, None), (2, ""), (3, " \n\t "), (4, prose(3, 50)), (4, prose(3, 50)), (5, prose(3, 50)), (6, long), (7, "a\x0bb\x0cc\rd  e"), (8, "Ünïcode　and nbsp"), (9, prose(4, 60), None)]


def with_clashing_columns(docs):
    """The same documents with extra columns named like ones that operators use inside."""
    return docs.withColumns({c: F.lit("x") for c in ("size", "words", "node", "score", "predicted", "place", "chunks", "label")})
