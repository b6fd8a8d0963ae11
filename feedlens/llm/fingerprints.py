"""SimHash fingerprints and search within a Hamming radius.

Terms are pairs of neighbouring words. Every term hash votes on the 64 bits with the term's
weight, +w where its bit is 1 and -w where it is 0; the fingerprint holds the signs. Votes are 32
sums of two 32-bit lanes each, so Spark adds them up in generated code and only one row per
document is shuffled.

Search: fingerprints within ``radius`` bits of each other agree in at least ``blocks - radius`` of
``blocks`` equal blocks. There is one table for each choice of that many blocks, keyed by their
bits, and a lookup in all tables finds every such pair.

Defined cases: null texts count as empty; empty texts have fingerprint 0; rows with equal id and
text are one document; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import materialized, words

LANES = 0x100000001
KEY = ["id_key", "text_key"]


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that is never null: the id, and a hash of the text that also tells a
    missing id from a real one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id"), F.lit(0)).alias("id_key"),
        F.xxhash64(text, F.col("doc_id").isNull()).alias("text_key"),
        text.alias("text"),
    )


def simhash(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` with the 64-bit fingerprint of their ``text``. Longer words
    are rarer and say more, so a term weighs as much as its letters, up to 20."""
    tokens = texts.select(*keys, words(F.col("text")).alias("w"))
    pairs = F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("b"))
    terms = tokens.select(*keys, F.explode_outer(pairs).alias("t")).select(*keys, "t.a", "t.b")
    weight = F.least(F.coalesce(F.length("a"), F.lit(0)) + F.coalesce(F.length("b"), F.lit(0)), F.lit(20)).cast("long")
    terms = terms.select(*keys, F.xxhash64("a", "b").alias("h"), weight.alias("w"))
    votes = [F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(LANES)) * F.col("w")).alias(f"v{j}") for j in range(32)]
    sums = terms.groupBy(*keys).agg(F.sum("w").alias("total"), *votes)
    low = [F.when(2 * F.col(f"v{j}").bitwiseAND(F.lit(0xFFFFFFFF)) > F.col("total"), F.lit(1 << j)).otherwise(F.lit(0)) for j in range(32)]
    high = [F.when(2 * F.shiftrightunsigned(f"v{j}", 32) > F.col("total"), F.lit(1 << j)).otherwise(F.lit(0)) for j in range(32)]

    def together(bits: list[Column]) -> Column:
        out = bits[0].cast("long")
        for b in bits[1:]:
            out = out.bitwiseOR(b.cast("long"))
        return out

    return sums.select(*keys, F.shiftleft(together(high), 32).bitwiseOR(together(low)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the 64 bits in which two fingerprints agree."""
    return (F.lit(64) - F.bit_count(a.bitwiseXOR(b))) / F.lit(64.0)


def block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The fingerprint's keys in all block tables: (table, bits of the chosen blocks)."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = []
    for table, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(table).alias("table"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """For every distinct ``fingerprint`` of ``queries``, how many rows of ``fingerprints`` lie
    within ``radius`` bits, itself included. Equal fingerprints are counted before the search."""
    counted = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    table = counted.select("n", F.col("fingerprint").alias("other"), F.explode(block_keys(F.col("fingerprint"), radius, blocks)).alias("key"))
    asked = queries.select("fingerprint").distinct()
    asked = asked.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), radius, blocks)).alias("key"))
    found = asked.join(table, "key").where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
    return found.select("fingerprint", "other", "n").distinct().groupBy("fingerprint").agg(F.sum("n").alias("n_near"))


def in_order(texts: DataFrame) -> DataFrame:
    """Keys and length of each document with ``place``, its dense position by ascending id. Spark
    sorts by range; positions within a range are shifted by the sizes of the ranges before it."""
    ids = texts.select("doc_id", *KEY, F.length("text").alias("n_chars")).distinct()
    ids = materialized(ids.orderBy("doc_id", "text_key").withColumn("at", F.monotonically_increasing_id()))
    ranges = ids.groupBy(F.shiftright("at", 33).alias("range")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    local = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return materialized(ids.join(ranges, F.shiftright("at", 33) == F.col("range")).withColumn("place", F.col("before") + local).drop("at", "range", "before"))


def edit_with_next(docs: DataFrame, part: int = 4) -> tuple[DataFrame, DataFrame]:
    """Every text together with an edited version whose last 1/``part`` is replaced by the
    beginning of the next document, and the order of the documents.

    Each document sends the piece its predecessor needs, so a text is shuffled once by its key and
    a quarter of it once more.
    """
    texts = keyed(docs)
    order = in_order(texts)
    n = order.count()
    previous = order.select(((F.col("place") + 1) % n).alias("place"), F.col("id_key").alias("to_id"), F.col("text_key").alias("to_text"), F.floor(F.col("n_chars") / part).cast("int").alias("take"))
    wanted = order.join(previous, "place").select(*KEY, "to_id", "to_text", "take")
    heads = texts.select(*KEY, "text").join(wanted, KEY).select(F.col("to_id").alias("id_key"), F.col("to_text").alias("text_key"), F.expr("left(text, take)").alias("head"))
    kept = F.expr(f"left(text, length(text) - cast(floor(length(text) / {part}) AS int))")
    edited = texts.select(*KEY, "text").join(heads.dropDuplicates(KEY), KEY).select(*KEY, "text", F.concat(kept, F.col("head")).alias("edited"))
    return edited, order


def fingerprint_stability(docs: DataFrame, query_every: int = 50, radius: int = 3) -> DataFrame:
    """Fingerprint of every document and of its edited text, their likeness, and the likeness to the
    next document. For documents whose id is divisible by ``query_every``, ``n_near`` is the number of
    other documents within ``radius`` bits."""
    edited, order = edit_with_next(docs)
    versions = F.explode(F.array(F.struct(F.lit("").alias("sha"), F.col("text").alias("text")), F.struct(F.sha2(F.col("edited"), 256).alias("sha"), F.col("edited").alias("text"))))
    prints = simhash(edited.select(*KEY, versions.alias("v")).select(*KEY, "v.sha", "v.text"), [*KEY, "sha"])
    own = F.col("sha") == ""
    prints = materialized(prints.groupBy(*KEY).agg(F.max(F.when(own, F.col("fingerprint"))).alias("fingerprint"), F.max(F.when(~own, F.col("fingerprint"))).alias("edited_fingerprint"), F.max("sha").alias("edited_sha256")))
    rows = materialized(order.join(prints, KEY))
    n = F.lit(order.count())
    following = rows.select(F.pmod(F.col("place") - 1, n).alias("place"), F.col("fingerprint").alias("next_fingerprint"))
    near = within_radius(rows.where(F.col("doc_id") % query_every == 0), rows, radius)
    hexed = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
    return (
        rows.join(following, "place")
        .join(near, "fingerprint", "left")
        .select(
            "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", hexed("fingerprint"), hexed("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
            F.when(F.col("doc_id") % query_every == 0, F.col("n_near") - 1).alias("n_near"),
        )
    )
