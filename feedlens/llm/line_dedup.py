"""Removal of repeated multi-line passages.

A passage is two or more consecutive lines with text. Every pair of neighbouring lines is looked up
by the hashes of both; one that occurs earlier (smallest id, then earliest in the text) is removed, so
of a longer passage every line goes, wherever it starts and whatever surrounds it. A pair that
overlaps its own first place stays. Before anything is removed the bytes of the lines are compared;
pairs with a line that only shares its hash with another stay.

Only hashes are shuffled to find repeats; repeated lines move once for the byte comparison, where
equal ones are merged before the shuffle, and texts once for the removal.

Defined cases: a null text stays null; texts of one line, and single lines that occur elsewhere
between other neighbours, are never changed; blank lines belong to the line before them and are not
compared; a copy of a whole text of several lines becomes empty; rows with equal id and text are one
document and are cleaned alike; other columns are kept as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import SPACES, materialized

KEY = ["id_key", "text_key"]

#: A line break before a line with text.
BREAK = r"\n(?=[ \t\x0B\f\r]*[^ \t\n\x0B\f\r])"


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with keys that are never null."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({"id_key": F.coalesce(F.col("doc_id"), F.lit(0)), "text_key": F.xxhash64(text, F.col("doc_id").isNull())})


def with_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``lines`` of each text, each with the blank lines after it. Texts are split after
    they are joined, so that shuffles carry them once."""
    return docs.withColumn("lines", F.split(F.coalesce(F.col("text"), F.lit("")), BREAK))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Keys and numbers of the lines to remove, one row per document that loses any."""
    # Only the first line can be blank: blank lines at the start of a text have no line before them.
    bare = F.transform("lines", lambda x, i: F.when((i > 0) | (F.btrim(x, F.lit(SPACES)) != ""), F.substring_index(x, "\n", 1)))
    texts = with_keys(docs.select("doc_id", "text")).select(*KEY, "text")
    hashes = with_lines(texts).select(*KEY, bare.alias("lines")).select(*KEY, F.transform("lines", lambda x: F.when(x.isNotNull(), F.xxhash64(x))).alias("hashes"))
    pairs = F.zip_with("hashes", F.expr("slice(hashes, 2, size(hashes))"), lambda a, b: F.struct(a.alias("one"), b.alias("two")))
    found = hashes.select(*KEY, F.posexplode(pairs).alias("number", "pair")).select(*KEY, "number", "pair.*").where("one IS NOT NULL AND two IS NOT NULL")
    found = materialized(found.distinct())
    place = F.struct("id_key", "text_key", "number")
    often = found.groupBy("one", "two").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    found = materialized(found.join(often, ["one", "two"]))

    asked = found.select(*KEY, F.explode(F.array("number", F.col("number") + 1)).alias("number")).groupBy(*KEY).agg(F.collect_set("number").alias("numbers"))
    compared = with_lines(texts.join(asked, KEY)).select("numbers", bare.alias("lines"))
    compared = compared.select(F.explode(F.transform("numbers", lambda i: F.get("lines", i))).alias("line"))
    distinct = compared.select(F.xxhash64("line").alias("hash"), "line").distinct()
    clashes = distinct.groupBy("hash").agg(F.count("*").alias("n_lines")).where("n_lines > 1").select("hash")

    same_text = (F.col("id_key") == F.col("first.id_key")) & (F.col("text_key") == F.col("first.text_key"))
    later = found.where(~same_text | (F.col("number") > F.col("first.number") + 1))
    # Clashes of 64-bit hashes are few; sending them to all tasks keeps a very common line from filling one.
    for side in ("one", "two"):
        later = later.join(F.broadcast(clashes.withColumnRenamed("hash", side)), side, "left_anti")
    return later.select(*KEY, F.explode(F.array("number", F.col("number") + 1)).alias("number")).groupBy(*KEY).agg(F.collect_set("number").alias("repeated"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_removed_lines``."""
    rows = with_lines(with_keys(docs).join(repeated_lines(docs), KEY, "left"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
    cleaned = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    n_lines = lambda x: F.length(x) - F.length(F.replace(x, F.lit("\n"), F.lit(""))) + 1
    removed = F.coalesce(F.aggregate("repeated", F.lit(0), lambda n, i: n + n_lines(F.get("lines", i))), F.lit(0)).cast("long")
    columns = [cleaned.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_removed_lines"]
    return rows.select(*columns, removed.alias("n_removed_lines"))
