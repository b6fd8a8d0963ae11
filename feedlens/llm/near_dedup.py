"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document is the set of its distinct word shingles; two documents are linked if the sets' Jaccard
similarity reaches a threshold, and groups are the connected components of the links.

One hash function orders all shingles; a sketch is the ``k`` smallest hashes of a set. Equal sets are
merged first. Inverted lists over the retained values give candidate pairs. With values ordered
from rare to frequent, linked sketches must share one of their first few values: a document whose
rare values nobody shares has no partner and enters no list, so a passage that a third of all documents
contain makes no candidates. A short list gives all its pairs. In a longer one every member meets
the list's most typical members: one that links to neither shares more with a partner than
those do, so the two meet in a rarer list. The sketch of the union estimates the similarity of each
candidate pair, and full shingle sets decide.

Defined cases: null and blank texts have no shingles and link to nothing; a text of fewer words than a
shingle is one shingle; repeated rows and copies are one node; a null id never names a component that
has another id; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import materialized, release_caches
from feedlens.llm.graph import components
from feedlens.llm.wordhash import gram_hashes, hash_words, mix, slices

#: Lists up to this length give all pairs, longer ones first pairs with HUBS typical members.
SHORT_LIST = 64
HUBS = 4
#: Members of a long list that are compared with as many others at a time, and values counted at once.
BLOCK = 512
VALUES_AT_ONCE = 4096
#: Standard deviations that an estimate may lie below the threshold.
MARGIN = 5


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased."""
    words = hash_words(texts, lower=True)
    grams = gram_hashes(words.hashes, n_words)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n_words:
            out.append(np.unique(grams[a : b - n_words + 1]))
        else:
            out.append(gram_hashes(words.hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


def sketches(docs: DataFrame, n_words: int, k: int) -> DataFrame:
    """Set size, a 128-bit signature of the whole set and its ``k`` smallest hashes per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_caches()
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), n_words)
                signs = [np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64), np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)]
                heads = [s[:k].view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()), *[pa.array(s.view(np.int64)) for s in signs], pa.array(heads, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_shingles", "sign_a", "sign_b", "sketch"],
                )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, sign_a long, sign_b long, sketch array<long>")


def least_overlap(n: Column, k: int, threshold: float) -> Column:
    """Values that the sketch of a set of size ``n`` shares with any linked one: exact while both
    sketches hold whole sets, else ``MARGIN`` standard deviations below the expected number."""
    size = F.least(n, F.lit(k))
    exact = F.ceil(threshold * size - 1e-9)
    likely = F.floor(threshold * size - MARGIN * F.sqrt(threshold * (1 - threshold) * size))
    return F.greatest(F.when(n <= threshold * k, exact).otherwise(likely), F.lit(1))


def rare_values(nodes: DataFrame, k: int, threshold: float) -> DataFrame:
    """The inverted lists: each node with its rarest shared values, of which any linked node has one."""
    postings = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    shared = postings.join(lists, "value").groupBy("node", "n_shingles").agg(F.collect_list(F.struct("df", "value")).alias("values"), F.sum("df").alias("typical"))
    size = F.least("n_shingles", F.lit(k))
    prefix = size - least_overlap(F.col("n_shingles"), k, threshold) + 1 - (size - F.size("values"))
    keys = shared.where(prefix > 0).select("node", "n_shingles", "typical", F.explode(F.slice(F.array_sort("values"), 1, prefix.cast("int"))).alias("v")).select("node", "n_shingles", F.shiftleft("typical", 16).bitwiseOR(F.pmod(F.xxhash64("node"), F.lit(1 << 16))).alias("typical"), "v.*")
    return materialized(keys)


def candidate_pairs(keys: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) of nodes that may be linked: all of short lists, those with typical
    members of long ones."""
    member = F.struct("node", "n_shingles")
    short = keys.where(F.col("df") <= SHORT_LIST).groupBy("value").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    short = short.select(F.explode("members").alias("x"), "members").select("x", F.explode("members").alias("y"))
    long = keys.where(F.col("df") > SHORT_LIST)
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(HUBS)).alias("part")
    hubs = long.groupBy("value", part).agg(F.max_by(member, "typical").alias("hub")).groupBy("value").agg(F.collect_list("hub").alias("hubs"))
    met = long.join(hubs, "value").groupBy("node", "n_shingles").agg(F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))
    starred = met.select(member.alias("x"), F.explode("hubs").alias("y"))
    pairs = short.union(starred).where(F.col("x.node") != F.col("y.node"))
    pairs = pairs.where(F.least("x.n_shingles", "y.n_shingles") >= threshold * F.greatest("x.n_shingles", "y.n_shingles") - 1e-9)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def unmet_members(keys: DataFrame, nodes: DataFrame, groups: DataFrame, k: int, threshold: float) -> DataFrame:
    """Blocks of members of long lists with the pairs to compare: those that share enough of their sketches
    but are in different components of ``groups``. A row has the block's ``members`` and, as places in that
    list, the pairs ``x``, ``y``.

    The members of a list's largest component need no comparison with each other, so they form
    blocks of their own; all other pairs of blocks are compared."""
    long = keys.where(F.col("df") > SHORT_LIST).select("value", "node")
    long = materialized(long.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    parts = long.groupBy("value", "component").agg(F.count("*").alias("n"))
    lists = parts.groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("n_main"), (F.sum("n") - F.max("n")).alias("n_apart")).where("n_apart > 0")
    n_apart, n_main = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n_apart", "n_main"))
    spread = lambda n: F.pmod(F.xxhash64("node", F.lit(2)), n).cast("int")
    apart = F.col("component") != F.col("main")
    open_lists = long.join(lists, "value").select("value", "node", "component", F.when(apart, spread(n_apart)).otherwise(n_apart + spread(n_main)).alias("block"), F.when(apart, n_apart + n_main).otherwise(n_apart).alias("n_others"))
    places = open_lists.groupBy("node", "component").agg(F.array_sort(F.collect_list(F.struct("value", "block", "n_others"))).alias("places"))
    members = places.join(nodes.select("node", "n_shingles", "sketch", least_overlap(F.col("n_shingles"), k, threshold).cast("int").alias("least")), "node")
    members = members.withColumn("values", F.col("places.value")).withColumn("place", F.explode("places")).select("node", "component", "n_shingles", "sketch", "least", "values", "place.*")
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1))).drop("n_others")
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def compare(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        value, low, high = (x.as_py() for x in key)
        node, component, size, least, block = (part.column(c).to_numpy() for c in ("node", "component", "n_shingles", "least", "block"))
        x, y = np.flatnonzero(block == low), np.flatnonzero(block == high)
        sketch = part.column("sketch").combine_chunks()
        owner = np.repeat(np.arange(len(node)), np.diff(sketch.offsets.to_numpy()))
        common = common_values(sketch.flatten().to_numpy(), owner, x, y)
        enough = common >= np.maximum(least[x][:, None], least[y])
        enough &= component[x][:, None] != component[y]
        enough &= np.minimum(size[x][:, None], size[y]) >= threshold * np.maximum(size[x][:, None], size[y]) - 1e-9
        i, j = x[np.nonzero(enough)[0]], y[np.nonzero(enough)[1]]
        values = [set(v) for v in part.column("values").to_pylist()] if len(i) else []
        # A pair that shares several lists counts in the first of them.
        first = np.array([a < b or low != high for a, b in zip(i, j)], bool)
        first[first] = [min(values[a] & values[b]) == value for a, b in zip(i[first], j[first])]
        used, ends = np.unique(np.concatenate([i[first], j[first]]), return_inverse=True)
        rows = [] if not len(used) else [{"block": f"{value}:{low}:{high}", "members": node[used], "x": ends[: first.sum()], "y": ends[first.sum() :]}]
        kinds = pa.schema([("block", pa.string()), ("members", pa.list_(pa.int64())), ("x", pa.list_(pa.int32())), ("y", pa.list_(pa.int32()))])
        return pa.Table.from_pylist(rows, kinds)

    return met.groupBy("value", "low", "high").applyInArrow(compare, "block string, members array<long>, x array<int>, y array<int>")


def common_values(values: np.ndarray, owner: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many values each of the owners ``x`` shares with each of ``y``."""
    _, place, often = np.unique(values, return_inverse=True, return_counts=True)
    column = np.where(often > 1, np.cumsum(often > 1) - 1, -1)[place]
    total = np.zeros((len(x), len(y)), np.float32)
    for first in range(0, int((often > 1).sum()), VALUES_AT_ONCE):
        inside = (column >= first) & (column < first + VALUES_AT_ONCE)
        held = np.zeros((int(owner.max()) + 1, VALUES_AT_ONCE), np.float32)
        held[owner[inside], column[inside] - first] = 1
        total += held[x] @ held[y].T
    return total


def joining_links(blocks: DataFrame, nodes: DataFrame, docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Links among the pairs of each block, by full shingle sets: as many as join what the block can join."""
    members = blocks.select("block", F.explode("members").alias("node"))
    sets = members.select("node").distinct()
    sent = members.withColumnRenamed("block", "of_block").join(full_sets(sets, nodes, docs, n_words), "node")

    def link(block: pa.Table, parts: pa.Table) -> pa.Table:
        members = np.array(block["members"][0].as_py())
        x, y = (np.array(block[c][0].as_py()) for c in ("x", "y"))
        shingles = dict(zip(parts["node"].to_pylist(), parts["shingles"]))
        held = [np.frombuffer(shingles[m].as_buffer(), np.uint64) for m in members.tolist()]
        sizes = np.array([len(h) for h in held])
        _, values = np.unique(np.concatenate(held), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        group, found = np.arange(len(members)), []
        order = np.argsort(x, kind="stable")
        for i, partners in zip(*_runs(x[order], y[order])):
            seen = np.zeros(values.max() + 1, bool)
            seen[values[starts[i] : starts[i] + sizes[i]]] = True
            common = np.add.reduceat(seen[values], starts, dtype=np.int64)[partners]
            close = 100 * common >= round(100 * threshold) * (sizes[i] + sizes[partners] - common)
            for j in partners[close]:
                if group[i] != group[j]:
                    found.append((members[i], members[j]))
                    group[group == group[j]] = group[i]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})

    return blocks.groupBy("block").cogroup(sent.groupBy("of_block")).applyInArrow(link, "a long, b long")


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys of a sorted array, each with its values."""
    distinct, first = np.unique(keys, return_index=True)
    return distinct, np.split(values, first[1:])


def likely_pairs(pairs: DataFrame, nodes: DataFrame, k: int, threshold: float) -> DataFrame:
    """Pairs whose similarity, estimated from the sketch of their union, may reach the threshold."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    # Sketches order values as unsigned numbers; flipping the top bit gives that order to signed ones.
    flipped = lambda c: F.transform(c, lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))
    union = F.slice(F.sort_array(F.array_union(flipped("sketch_a"), flipped("sketch_b"))), 1, k)
    both = both.select("a", "b", "sketch_a", "sketch_b", flipped(union).alias("union"))
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), F.col("union")))
    size = F.size("union")
    return both.where(common >= threshold * size - MARGIN * F.sqrt(threshold * (1 - threshold) * size)).select("a", "b")


def full_sets(asked: DataFrame, nodes: DataFrame, docs: DataFrame, n_words: int) -> DataFrame:
    """Whole shingle sets of the asked nodes, from their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), n_words)]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    places = nodes.join(asked, "node").select("node", F.col("first_id").alias("id_key"), "text_key")
    texts = docs.select(F.coalesce(F.col("doc_id"), F.lit(0)).alias("id_key"), F.xxhash64("text").alias("text_key"), "text")
    return materialized(texts.join(places, ["id_key", "text_key"]).select("node", "text").dropDuplicates(["node"]).mapInArrow(run, "node long, shingles binary"))


def linked_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                merged = np.concatenate([x, y])
                merged.sort()
                common = int((merged[1:] == merged[:-1]).sum())
                linked.append(100 * common >= round(100 * threshold) * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = full_sets(asked, nodes, docs, n_words)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n_words: int = 5, threshold: float = 0.8, k: int = 48) -> DataFrame:
    """One row per document: size of its shingle set, ``component_id`` (the smallest id it is
    linked to, directly or not) and ``kept`` (it is the one that stays)."""
    rows = materialized(sketches(docs, n_words, k))
    signs = ["sign_a", "sign_b"]
    known = F.coalesce(F.col("doc_id"), F.lit(0))
    nodes = rows.where("n_shingles > 0").groupBy(*signs, "n_shingles").agg(F.min("doc_id").alias("smallest"), F.min(known).alias("first_id"), F.min_by("text_key", known).alias("text_key"), F.min_by("sketch", known).alias("sketch"))
    nodes = materialized(nodes.withColumn("node", F.monotonically_increasing_id()))
    keys = rare_values(nodes, k, threshold)
    likely = materialized(likely_pairs(candidate_pairs(keys, threshold), nodes, k, threshold))
    links = materialized(linked_pairs(likely, nodes, docs, n_words, threshold))
    groups = components(links)
    blocks = materialized(unmet_members(keys, nodes, groups, k, threshold))
    more = materialized(joining_links(blocks, nodes, docs, n_words, threshold))
    if not more.isEmpty():
        groups = components(links.union(more))
    labelled = materialized(nodes.select(*signs, "node", "smallest").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labelled = labelled.join(names, "component").select(*signs, "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", *signs).join(labelled, signs, "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
