"""Quality classifier: a naive-Bayes support vector machine on n-gram indicators.

Features of a text are the hashed words, word pairs and character-class 4-grams it contains (upper
case, lower case, digits and each punctuation mark are classes; a word that repeats its
predecessor counts as one special word). An indicator is scaled by the log ratio of its counts in
the two classes, and a linear hinge-loss model is fitted on the scaled indicators by dual
coordinate descent. Margins of held-back training rows calibrate the score.

The model is fitted on at most ``max_train_docs`` labelled documents, chosen by a hash of their
id; scoring runs on every whole text. Defined cases: null and empty texts have no features and get
the score of the model's intercept; documents without a label are only scored; conflicting labels
of one id count as the smaller one; other columns are ignored; an empty table gives an empty result,
and without labels of both classes every score is the share of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.common import release_caches
from feedlens.llm.wordhash import gram_hashes, hash_words, slices

WORD_BITS = 18
CLASS_BITS = 16
N_FEATURES = (2 << WORD_BITS) + (1 << CLASS_BITS)


def byte_classes() -> np.ndarray:
    """16 classes of bytes: letters, digits, white space, and punctuation by its code."""
    classes = np.zeros(256, dtype=np.uint16)
    for b in range(256):
        c = chr(b)
        if b >= 128 or "a" <= c <= "z":
            classes[b] = 1
        elif "A" <= c <= "Z":
            classes[b] = 2
        elif "0" <= c <= "9":
            classes[b] = 3
        elif c == " ":
            classes[b] = 4
        elif b < 32:
            classes[b] = 5
        else:
            classes[b] = 6 + b % 10
    return classes


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text: (text index, feature), sorted."""
    words = hash_words(texts)
    n = len(texts)
    doc = words.doc
    h = words.hashes.copy()
    same = np.zeros(len(h), dtype=bool)
    same[1:] = (h[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    h[same] = np.uint64(1)
    shift = np.uint64(64 - WORD_BITS)
    single = (doc << 20) | (h >> shift).astype(np.int64)
    inside = doc[1:] == doc[:-1]
    pair = (doc[:-1][inside] << 20) | ((gram_hashes(h, 2) >> shift).astype(np.int64) + (1 << WORD_BITS))[inside]
    classes = byte_classes()[words.data].astype(np.int64)
    seen = np.zeros(n << CLASS_BITS, dtype=bool)
    if len(classes) > 3:
        gram = (classes[:-3] << 12) | (classes[1:-2] << 8) | (classes[2:-1] << 4) | classes[3:]
        owner = np.repeat(np.arange(n), np.diff(words.offsets))
        within = owner[:-3] == owner[3:]
        seen[(owner[:-3][within] << CLASS_BITS) | gram[within]] = True
    grams = np.flatnonzero(seen)
    grams = ((grams >> CLASS_BITS) << 20) | ((grams & ((1 << CLASS_BITS) - 1)) + (2 << WORD_BITS))
    both = np.concatenate([np.unique(np.concatenate([single, pair])), grams])
    both.sort()
    return both >> 20, both & ((1 << 20) - 1)


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, y: np.ndarray, cost: np.ndarray, epochs: int = 8, seed: int = 1) -> np.ndarray:
    """Weights of a linear hinge-loss model. Row i has value ``values[f]`` at each feature f in
    ``rows[i]`` and, as the last feature, an intercept of 1."""
    w = np.zeros(len(values) + 1)
    norm = np.array([float(np.dot(values[r], values[r])) + 1.0 for r in rows])
    alpha = np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            r = rows[i]
            margin = float(np.dot(w[r], values[r])) + w[-1]
            new = min(max(alpha[i] - (y[i] * margin - 1.0) / norm[i], 0.0), cost[i])
            step = (new - alpha[i]) * y[i]
            if step:
                w[r] += step * values[r]
                w[-1] += step
                moved = max(moved, abs(step) * norm[i])
                alpha[i] = new
        if moved < 1e-3:
            break
    return w


def calibrate(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margin to probability, by Newton steps on
    targets that stay off 0 and 1."""
    n1, n0 = (y > 0).sum(), (y < 0).sum()
    t = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margins, np.ones_like(margins)])
    ab = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - t) + 1e-3 * (ab - [1.0, 0.0]))
        ab -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(max(ab[0], 1e-3)), float(ab[1])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float, float, float]:
    """(weight per feature, intercept, slope, offset) from feature lists and 0/1 labels."""
    y = np.where(labels > 0, 1.0, -1.0)
    if len(set(y)) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        return np.zeros(N_FEATURES, np.float32), 0.0, 1.0, float(np.log(share / (1 - share)))

    def train(index: np.ndarray) -> np.ndarray:
        counts = {s: np.bincount(np.concatenate([rows[i] for i in index if y[i] == s] or [np.zeros(0, int)]), minlength=N_FEATURES) + 1.0 for s in (1.0, -1.0)}
        ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
        scaled = ratio / max(1e-9, np.sqrt(np.mean([np.dot(ratio[rows[i]], ratio[rows[i]]) for i in index])))
        balance = {s: len(index) / (2 * max(1, (y[index] == s).sum())) for s in (1.0, -1.0)}
        w = dual_coordinate_descent([rows[i] for i in index], scaled, y[index], np.array([10.0 * balance[y[i]] for i in index]))
        return np.append(w[:-1] * scaled, w[-1])

    fold = np.arange(len(rows)) % 5
    margins = np.zeros(len(rows))
    trained = np.flatnonzero(fold != 0)
    part = train(trained if len(set(y[trained])) == 2 else np.arange(len(rows)))
    for i in range(len(rows)):
        margins[i] = part[rows[i]].sum() + part[-1]
    held = np.flatnonzero(fold == 0)
    slope, offset = calibrate(margins[held], y[held]) if len(set(y[held])) == 2 else (1.0, 0.0)
    w = train(np.arange(len(rows)))
    return w[:-1].astype(np.float32), float(w[-1]), slope, offset


def held_out_row(doc_id: Column) -> Column:
    """One document in five, by its id, never teaches the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def feature_rows(docs: DataFrame) -> DataFrame:
    """Label and feature list of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                doc, feature = text_features(part.column("text"))
                offsets = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))], names=["label", "features"])

    return docs.select("label", "text").mapInArrow(run, "label int, features array<int>")


def train_quality_model(docs: DataFrame, labels: DataFrame, max_train_docs: int = 8000) -> tuple[np.ndarray, float, float, float]:
    """Fit on at most ``max_train_docs`` labelled rows outside the held-out fifth."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out_row(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_train_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    table = feature_rows(sample.orderBy(F.xxhash64("doc_id"), "doc_id")).toArrow()
    rows = []
    for chunk in table.column("features").chunks:
        edges, features = chunk.offsets.to_numpy(), chunk.values.to_numpy()
        rows += [features[a:b] for a, b in zip(edges[:-1], edges[1:])]
    return fit(rows, np.array(table.column("label").to_pylist(), dtype=float))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float, float, float], threshold: float = 0.3) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1: score at least
    ``threshold``). Even odds between the classes are mapped to the threshold."""
    weights, intercept, slope, offset = model
    offset += float(np.log(threshold / (1 - threshold)))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    names = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_caches()
        for batch in batches:
            for part in slices(batch, "text"):
                doc, feature = text_features(part.column("text"))
                margin = np.bincount(doc, weights=shared.value[feature], minlength=part.num_rows) + intercept
                score = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=[*names, "score", "predicted"])

    schema = docs.select(*names).schema.add("score", T.DoubleType()).add("predicted", T.IntegerType())
    return docs.select(*names).mapInArrow(run, schema)
