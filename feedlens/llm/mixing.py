"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of documents in a random order that is fixed by their content. A
document's virtual finish time is the number of words its source has sent up to and including
it, divided by the source's weight. Sending documents in order of virtual finish time serves the
sources in proportion to their weights; a source that has sent all it may (``max_epochs`` times its
size) leaves, and the others share the rest. The mix ends at the virtual time at which the word
budget is spent.

That time follows from the totals of the sources alone, so no task ever runs through the whole
stream: a source's running total is taken within about sqrt(n) bins of about sqrt(n) documents,
each shifted by the total of the bins before it. One hot source spreads over all tasks.

Defined cases: a null source is a source like any other; null or empty texts have size 0 and take
no words; rows repeated in full are separate documents; other columns are carried or ignored; an
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import materialized, words
from feedlens.operators.common import broadcast_if_small


def source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target``, the words each source contributes, to rows (source_size, weight).

    All sources fill at a speed of their weight until the budget (``share`` of all words) is spent
    or they hold ``max_epochs`` times their size. With the sources sorted by the time at which they
    are full, the level is the largest of the candidate levels "all before me are full, the rest
    share what is left" that the source itself does not fill before.
    """
    limit = max_epochs * F.col("source_size").cast("double")
    before = Window.orderBy("full_at", "source_rank").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("full_at", "source_rank").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = F.try_divide(share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.sum("weight").over(after))
    return (
        sources.withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), F.col("limit")))
        .drop("limit", "full_at", "level")
    )


def repeating_weights(weights: tuple[float, ...]) -> Column:
    """Weights dealt to the sources in order of their names, over and over."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_rank") - 1, F.lit(len(weights))) + 1).cast("int"))


def fair_schedule(docs: DataFrame, weight: Column, share: float = 1.5, max_epochs: int = 2, carry: tuple[str, ...] = (), seed: int = 7) -> DataFrame:
    """One row per document: its size in words, its source's size and target, its virtual finish
    time in the first pass over the source, and ``copies``, how often the mix takes it.

    ``weight`` is an expression over ``source`` and ``source_rank`` (1, 2, ... by name, null last).
    ``carry`` names further columns of ``docs`` to keep. The document at the end of a source's
    target is taken if at least half of it fits.
    """
    facts = docs.select(
        "doc_id",
        "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed)).alias("place"),
        *[F.col(c).alias(f"carried_{c}") for c in carry],
    )
    small = materialized(facts.select("source", "size", "place") if carry else facts)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = small.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("n_bins"))
    sources = sources.withColumn("source_rank", F.row_number().over(by_name)).withColumn("weight", weight.cast("double"))
    sources = broadcast_if_small(materialized(source_targets(sources, share, max_epochs)).withColumnRenamed("source", "name"))

    def binned(rows: DataFrame) -> DataFrame:
        return rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("bin", F.pmod("place", "n_bins"))

    totals = binned(small).groupBy("source_rank", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source_rank").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = totals.select("source_rank", "bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("bin_start"))
    queue = Window.partitionBy("source_rank", "bin").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = F.col("bin_start") + F.sum("size").over(queue)
    middle = F.col("sent") - F.col("size") / 2
    copies = sum((middle + epoch * F.col("source_size") < F.col("target")).cast("int") for epoch in range(max_epochs))
    return (
        binned(facts if carry else small)
        .join(bins, ["source_rank", "bin"])
        .withColumn("sent", sent)
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("sent") / F.col("weight")).alias("virtual_finish"),
            (F.col("source_size") / F.col("weight")).alias("epoch_time"),
            copies.alias("copies"),
            *[F.col(f"carried_{c}") for c in carry],
        )
    )


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """The mixed stream itself: the rows of ``docs`` that the mix takes, as often as it takes them,
    sorted over all files by virtual finish time."""
    rows = fair_schedule(docs, weight, share, max_epochs, carry=tuple(docs.columns))
    epochs = F.explode(F.expr("sequence(0, copies - 1)")).alias("epoch")
    sent = rows.where("copies > 0").select("*", epochs)
    order = F.col("virtual_finish") + F.col("epoch") * F.col("epoch_time")
    return sent.orderBy(order).select(*[F.col(f"carried_{c}").alias(c) for c in docs.columns])
