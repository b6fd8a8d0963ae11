"""How corpus filters interact: what each removes, depending on those before it.

Every filter has a table of the documents that fail it. What a filter removes after others is its table
left-anti joined with the documents that fail one of the others, what it finds removed already a
left-semi join. The order of the earlier filters does not matter, so every set of earlier filters is joined
once, all sets in one join keyed by (set, document), and the orders read their steps from the counts.
Tables with a row per document are joined by sorting: Spark judges them by their small compressed files, before
they are expanded to all sets, and would collect them on the driver to broadcast them.

Defined cases: a null text is empty; a null source is ''; a null doc_id has no place in the order of ids, so
it neither is a later copy nor makes others one, and has no labels; every row counts as a document, rows with equal ids too; a
document without labels loses none; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import materialized

UPPER = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#$%&*|"
COUNTS = ["removed", "redundant", "good_lost", "toxic_lost"]


def too_short(text: bytes, words: list[bytes]) -> bool:
    """Under 50 words."""
    return len(words) < 50


def too_repetitive(text: bytes, words: list[bytes]) -> bool:
    """Under 65% distinct words."""
    return 100 * len(set(words)) < 65 * len(words)


def too_loud(text: bytes, words: list[bytes]) -> bool:
    """Over 5% capital letters."""
    capitals = len(text) - len(text.translate(None, UPPER))
    return 100 * capitals > 5 * len(text.translate(None, CONTINUATION))


def has_symbols(text: bytes, words: list[bytes]) -> bool:
    return len(text) != len(text.translate(None, SYMBOLS))


#: Filters of a text by letter; a letter of its own stands for "copy of an earlier document".
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {"A": too_short, "B": too_repetitive, "C": too_loud, "D": has_symbols}
COPY_FILTER = "E"


def measure(docs: DataFrame, filters: dict[str, Callable[[bytes, list[bytes]], bool]] = TEXT_FILTERS) -> DataFrame:
    """One narrow row per document: a row number, the text filters it fails and a digest of its text."""

    def judge(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for block in blocks:
            failed, digests = [], []
            for value in block.column("text").cast(pa.binary()):
                text = value.as_py() or b""
                words = text.split()  # of bytes: at ASCII white space
                failed.append("".join(letter for letter, fails in filters.items() if fails(text, words)))
                digests.append(hashlib.sha256(text).digest())
            rows = range(number, number + block.num_rows)
            number += block.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), block.column("doc_id"), block.column("part"), pa.array(failed, pa.string()), pa.array(digests, pa.binary())], ["row", "doc_id", "part", "failed", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(judge, "row long, doc_id long, part string, failed string, digest binary")


def later_copies(measured: DataFrame) -> DataFrame:
    """Rows whose text a smaller doc_id has as well. Only texts that occur twice are joined."""
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return measured.join(first.hint("merge"), "digest").where("doc_id > first").select("row")


def failing_tables(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The failing documents of every filter, stored with one partition per filter: row, part, good, toxic."""
    label = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    by_text = measured.where("failed != ''").select("row", F.explode(F.split("failed", "")).alias("filter"))
    failing = by_text.unionByName(later_copies(measured).withColumn("filter", F.lit(COPY_FILTER)))
    known = measured.select("row", "doc_id", "part").join(label.hint("merge"), "doc_id", "left").select("row", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    return materialized(failing.join(known.hint("merge"), "row"), "filter")


def _expanded(failing: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """Each failing document once per set of filters that ``sets`` names for its filter."""
    lists = F.create_map(*itertools.chain(*[(F.lit(f), F.array(*map(F.lit, s))) for f, s in sets.items()]))
    return failing.withColumn("earlier", F.explode(lists[F.col("filter")]))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Per part (source), order of the filters and step: documents kept and removed, failing but removed
    before, failing only this filter, and labelled documents lost; ``shapley`` is what the filter removes
    summed over all orders."""
    measured = materialized(measure(docs))
    failing = failing_tables(measured, labels)
    subsets = ["".join(s) for n in range(len(filters) + 1) for s in itertools.combinations(filters, n)]
    gone = _expanded(failing, {f: [s for s in subsets if f in s] for f in filters}).groupBy("earlier", "row", "part").agg(F.lit(1).alias("one"))
    judged = _expanded(failing, {f: [s for s in subsets if f not in s] for f in filters})
    keys = ["earlier", "row"]
    removed = judged.join(gone.hint("merge"), keys, "left_anti").groupBy("part", "earlier", "filter").agg(
        F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")
    )
    redundant = judged.join(gone.hint("merge"), keys, "left_semi").groupBy("part", "earlier", "filter").agg(F.count(F.lit(1)).alias("redundant"))
    without = gone.groupBy("part", "earlier").agg(F.count(F.lit(1)).alias("n"))
    return _steps(measured.groupBy("part").agg(F.count(F.lit(1)).alias("total")), removed, redundant, without, filters)


def _steps(parts: DataFrame, removed: DataFrame, redundant: DataFrame, without: DataFrame, filters: str) -> DataFrame:
    """Every order and step of every part. The counts of a part, at most one per set and filter, are one map."""

    def lookup(counts: DataFrame, key: Column, value: Column, name: str) -> DataFrame:
        return counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name))

    after = F.concat_ws("-", "earlier", "filter")
    wide = parts.join(lookup(removed, after, F.struct("removed", "good_lost", "toxic_lost"), "removals"), "part", "left")
    wide = wide.join(lookup(redundant, after, F.col("redundant"), "found"), "part", "left").join(lookup(without, F.col("earlier"), F.col("n"), "gone"), "part", "left")

    def at(name: str, key: Column, field: str | None = None) -> Column:
        value = F.try_element_at(F.col(name), key)
        return F.coalesce(value[field] if field else value, F.lit(0)).cast("long")

    shares = {}
    for f in filters:
        others = [o for o in filters if o != f]
        shares[f] = sum(
            at("removals", F.lit(f"{''.join(s)}-{f}"), "removed") * (math.factorial(n) * math.factorial(len(others) - n))
            for n in range(len(filters)) for s in itertools.combinations(others, n)
        )
    wide = wide.withColumn("shares", F.create_map(*itertools.chain(*[(F.lit(f), share) for f, share in shares.items()])))
    orders = F.array(*[F.lit("".join(o)) for o in itertools.permutations(filters)])
    rows = wide.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    before = F.array_join(F.array_sort(F.split(F.expr("left(filter_order, step - 1)"), "")), "")
    upto = F.array_join(F.array_sort(F.split(F.expr("left(filter_order, step)"), "")), "")
    letter = F.expr("substring(filter_order, step, 1)")
    step, alone = F.concat_ws("-", before, letter), F.concat_ws("-", F.replace(F.lit(filters), letter), letter)
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - at("gone", upto)).alias("kept"),
        at("removals", step, "removed").alias("removed"),
        at("found", step).alias("redundant"),
        at("removals", alone, "removed").alias("unique_fails"),
        at("removals", step, "good_lost").alias("good_lost"),
        at("removals", step, "toxic_lost").alias("toxic_lost"),
        F.element_at("shares", letter).alias("shapley"),
    )
