"""Rule-based quality filter as a short-circuit cascade.

Rules are SQL conditions under which a document is rejected. Their cost and selectivity are
measured on a bounded sample; the cascade then asks the rule with the most rejections per unit of
cost first, and later rules only see what the earlier ones let through. The order changes the
work, never the verdict, because a document is kept only if no rule rejects it.

Defined cases: null and empty texts have no words and fail; columns other than ``doc_id`` and
``text`` are ignored; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import SPACES, materialized, words

SYMBOLS = "#*$%&|<>"

#: Conditions on the columns of ``text_measures`` and the text under which a document is rejected.
RULES: dict[str, str] = {
    "too_many_symbols": "n_symbols > 0.3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND n_dup_lines > 0.5 * size(split(text, '\\n'))",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "length(text) - length(replace(text, '!', '')) > 0.5 * n_words",
    "few_letters": "length(regexp_replace(text, '[^\\\\p{L}]+', '')) < 0.5 * word_chars",
}


def count_of(characters: str, text: Column) -> Column:
    """How many characters of the text are among ``characters``."""
    removed = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)
    return (F.length(text) - F.length(removed)).cast("long")


def text_measures(docs: DataFrame, window: int = 8) -> DataFrame:
    """Counts per document: words, characters in words, symbols, lines equal to an earlier line,
    and words within ``window``-word passages that the text holds more than once.

    Passages are compared by 64-bit hashes that double in length each step (2, 4, 8 words), so the
    work per word does not depend on the window; positions are looked at only in texts that repeat
    a passage at all.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("words", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = rows.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - count_of(SPACES, F.col("text"))).cast("long").alias("word_chars"),
        count_of(SYMBOLS, F.col("text")).alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("grams"),
    )
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    step = 1
    while step < window:
        shifted = F.slice("grams", step + 1, F.greatest(F.size("grams"), F.lit(1)))
        rows = rows.withColumn("grams", F.zip_with("grams", shifted, lambda a, b: F.xxhash64(a, b)))
        step *= 2
    rows = rows.withColumn("grams", F.slice("grams", 1, F.greatest(F.size("grams") - (window - 1), F.lit(0))))
    placed = F.array_sort(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), placed)).drop("grams")
    again = F.expr("filter(placed, (x, k) -> x.g <=> get(placed, k - 1).g OR x.g <=> get(placed, k + 1).g)")
    rows = rows.withColumn("places", F.array_sort(F.transform(again, lambda x: x["i"]))).drop("placed")
    covered = F.expr(f"aggregate(zip_with(places, slice(places, 2, greatest(size(places), 1)), (a, b) -> least({window}, coalesce(b - a, {window}))), 0L, (s, x) -> s + x)")
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")


def cascade_order(measured: DataFrame, rules: dict[str, str], repeats: int = 50) -> list[str]:
    """Rule names by rejections per second on ``measured``, a sample of measured documents.

    Every row is judged ``repeats`` times, so that the rule outweighs the start of the job, and the time of
    the same job without a rule is taken off. Each time is the shorter of two.
    """
    sample = materialized(measured.coalesce(1)).withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def judged(condition: str) -> tuple[int, float]:
        job = sample.agg(F.count_if(F.expr(condition)), F.sum("again"))
        rejected, times = job.first()[0], []
        for _ in range(2):
            began = time.perf_counter()
            job.first()
            times.append(time.perf_counter() - began)
        return rejected, min(times)

    idle = judged("text IS NULL")[1]
    results = {name: judged(condition) for name, condition in rules.items()}
    # A rule too cheap to measure counts as a hundredth of the empty job.
    return sorted(rules, key=lambda name: -results[name][0] / max(results[name][1] - idle, idle / 100))


def judge(docs: DataFrame, rules: dict[str, str] = RULES, min_words: int = 20, max_repeat_percent: int = 30, sample_rows: int = 1000) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated passages; ``kept`` are those that
    neither fail there nor in the cascade. Its order is found on at most ``sample_rows`` random documents.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # Documents are drawn before they are measured.
    share = min(1.0, sample_rows / max(1, docs.count()))
    drawn = docs if share == 1.0 else docs.sample(share, seed=1).limit(sample_rows)
    # Measures are written before they are filtered: pushed below them, the filter would repeat their expressions.
    order = cascade_order(materialized(text_measures(drawn)).where(~base), rules)
    rejected = F.when(F.col("base_failed"), True)
    for name in order:
        rejected = rejected.when(F.expr(rules[name]), True)
    return text_measures(docs).withColumn("base_failed", base).withColumn("kept", ~rejected.otherwise(False)).drop("text")
