"""Removal of word passages that occur earlier in the corpus.

A window is ``window`` consecutive words. Every word covered by a window whose words also start at an
earlier place (smaller id, or earlier in the same text) is removed, all windows being judged on the
texts as they came.

Comparing all windows would shuffle every word of the corpus. Instead each window is represented by
its smallest hash among its short word grams, its anchor: equal windows have equal anchors, and
neighbouring windows mostly share one, so about one anchor in eight words is counted. Only windows whose
anchor occurs at least twice are then compared by a hash of all their words. The places of a frequent
anchor are split over several tasks, of which only the first place each goes on to a second comparison.

Defined cases: null and blank texts have no words; texts shorter than a window lose nothing; rows with
equal id and text are one document; texts that share an id are ordered by a hash; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import materialized
from feedlens.llm.wordhash import Words, gram_hashes, hash_words, slices

GRAM = 6
#: Places of one anchor that one task compares.
PLACES_PER_TASK = 20_000


def sliding(values: np.ndarray, width: int, smaller) -> np.ndarray:
    """``smaller`` (np.minimum or np.maximum) over every ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = smaller(out[: len(out) - step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that lies in one text, and the window's anchor."""
    anchors = sliding(gram_hashes(words.hashes, GRAM), window - GRAM + 1, np.minimum)
    doc = words.doc
    starts = np.flatnonzero(doc[: len(anchors)] == doc[window - 1 : window - 1 + len(anchors)]) if len(anchors) else np.zeros(0, np.int64)
    return starts, anchors[starts]


def anchor_places(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every gram that is the anchor of a window, once for each place."""
    grams = gram_hashes(words.hashes, GRAM)
    width = window - GRAM + 1
    starts, anchors = window_anchors(words, window)
    lows = np.zeros(len(grams) + width - 1, dtype=np.uint64)
    lows[starts + width - 1] = anchors
    places = np.flatnonzero((sliding(lows, width, np.maximum) == grams) & (grams > 0)) if len(grams) else np.zeros(0, np.int64)
    return words.doc[places], grams[places]


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """For each document the first words of its windows that also start earlier."""
    key = ["id_key", "text_key"]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                doc, grams = anchor_places(hash_words(part.column("text")), window)
                both = np.lexsort((grams, doc))
                doc, grams = doc[both], grams[both]
                heads = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1]))) if len(doc) else np.zeros(0, np.int64)
                counts = np.diff(np.append(heads, len(doc)))
                rows = pa.array(doc[heads])
                yield pa.RecordBatch.from_arrays([part.column("id_key").take(rows), part.column("text_key").take(rows), pa.array(grams[heads].view(np.int64)), pa.array(counts.astype(np.int32))], names=[*key, "anchor", "n"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"))
                starts, anchors = window_anchors(words, window)
                doc = words.doc[starts]
                hashes = gram_hashes(words.hashes, window)[starts]
                edges = np.searchsorted(doc, np.arange(part.num_rows + 1))
                tasks = np.zeros(len(starts), dtype=np.int32)
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    marked = part.column("anchors")[i].values
                    known = marked.field("anchor").to_numpy().view(np.uint64)
                    order = np.argsort(known)
                    at = np.minimum(np.searchsorted(known, anchors[a:b], sorter=order), len(known) - 1)
                    tasks[a:b] = np.where(known[order[at]] == anchors[a:b], marked.field("tasks").to_numpy()[order[at]], 0)
                found = np.flatnonzero(tasks)
                rows = pa.array(doc[found])
                at = (starts - words.first[doc])[found].astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("id_key").take(rows), part.column("text_key").take(rows), pa.array(at), pa.array(hashes[found].view(np.int64)), pa.array(tasks[found])], names=[*key, "at", "words", "tasks"])

    anchors = texts.mapInArrow(places, "id_key long, text_key long, anchor long, n int")
    often = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor", F.ceil(F.col("n") / PLACES_PER_TASK).cast("int").alias("tasks"))
    marked = materialized(anchors.drop("n").join(often, "anchor").groupBy(*key).agg(F.collect_list(F.struct("anchor", "tasks")).alias("anchors")))
    found = texts.join(marked, key).select(*key, "text", "anchors").mapInArrow(candidates, "id_key long, text_key long, at int, words long, tasks int")

    order = ["id_key", "text_key", "at"]
    task = F.pmod(F.xxhash64(*key), F.col("tasks"))
    found = found.withColumn("task", task)

    def ranked(rows: DataFrame, *by: str) -> DataFrame:
        return rows.withColumn("place", F.rank().over(Window.partitionBy(*by).orderBy(*order)))

    heads = ranked(found.where("tasks > 1"), "words", "task").where("place = 1")
    repeats = ranked(found, "words", "task").where("place > 1").select(*order).union(ranked(heads, "words").where("place > 1").select(*order))
    return repeats.groupBy(*key).agg(F.collect_set("at").alias("repeats"))


def remove_repeated_substrings(docs: DataFrame, window: int = 20, with_text: bool = False) -> DataFrame:
    """One row per document: its words, how many are removed, the SHA-256 of the kept words joined by
    spaces, and that text itself if asked for."""
    key = ["id_key", "text_key"]
    hashed = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("id_key"), F.xxhash64(hashed, F.col("doc_id").isNull()).alias("text_key"), "text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, digests, kept_texts = [], [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                words = (text.as_py() or "").encode().split()
                removed = 0
                kept = words
                if repeats.is_valid:
                    edges = np.zeros(len(words) + window + 1, dtype=np.int64)
                    starts = repeats.values.to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    stays = np.cumsum(edges)[: len(words)] == 0
                    removed = len(words) - int(stays.sum())
                    kept = compress(words, stays.tolist())
                joined = b" ".join(kept)
                counts.append(len(words))
                gone.append(removed)
                digests.append(hashlib.sha256(joined).hexdigest())
                kept_texts.append(joined.decode() if with_text else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    # Both joins take the same columns of the texts, so that Spark shuffles the texts once. The key tells a
    # missing id from a zero.
    rows = texts.join(repeated_windows(texts, window), key, "left")
    has_id = (F.col("id_key") != 0) | (F.col("text_key") == F.xxhash64(hashed, F.lit(False)))
    rows = rows.select(F.when(has_id, F.col("id_key")).alias("doc_id"), "text", "repeats")
    out = rows.mapInArrow(clean, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return out if with_text else out.drop("kept_text")
