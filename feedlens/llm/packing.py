"""Packing documents into as few training sequences as possible with a grouping genetic algorithm.

Texts become pieces of at most ``capacity`` tokens; only longer documents are cut, and their first
piece is the short one. Full pieces are sequences of their own. The others are dealt into blocks of about
``block_pieces``, each a bin-packing problem of its own, so the work is spread and no task holds more
than a block; a block wastes at most a fraction of a sequence against one global packing.

Every block is solved on several islands. A solution is a set of bins. Crossover puts well-filled
bins of one parent whole into the other, drops the bins that now hold a piece twice, and puts the
displaced pieces where they fit best. After each epoch an island receives the best solutions of its
neighbour. A block that reaches the lower bound, total length over capacity, is finished.

Defined cases: null and empty texts are one piece holding the end id; repeated rows are packed
each; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import materialized
from feedlens.llm.tokens import shared_encoder

Bins = list[list[int]]


def best_fit(items: list[int], sizes: list[int], bins: Bins, capacity: int) -> Bins:
    """Put the items, largest first, into the fullest bin that still takes each, or a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for b, members in enumerate(bins):
        room = capacity - sum(sizes[i] for i in members)
        by_room[room].append(b)
        open_rooms |= 1 << room
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        by_room[room - size].append(b)
        open_rooms |= 1 << (room - size)
    return bins


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, uneven filling leaves more room to improve."""
    return len(bins), -sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(a: Bins, b: Bins, sizes: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """Bins of ``b``, the fuller the likelier, injected whole into ``a``."""
    share = rng.uniform(0.1, 0.5)
    fill = np.array([sum(sizes[i] for i in x) / capacity for x in b])
    chosen = [x for x, f, r in zip(b, fill, rng.random(len(b))) if r < share * f**4 * 2]
    inside = {i for x in chosen for i in x}
    kept = [x for x in a if inside.isdisjoint(x)]
    displaced = [i for x in a if not inside.isdisjoint(x) for i in x if i not in inside]
    return best_fit(displaced, sizes, [list(x) for x in kept + chosen], capacity)


def mutate(bins: Bins, sizes: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """Empty the least filled bins and a few others, and place their pieces anew."""
    fill = [sum(sizes[i] for i in b) for b in bins]
    out = set(np.argsort(fill)[: max(1, len(bins) // 50)].tolist()) | set(rng.integers(0, len(bins), max(1, len(bins) // 20)).tolist())
    return best_fit([i for k in out for i in bins[k]], sizes, [list(b) for k, b in enumerate(bins) if k not in out], capacity)


def evolve(sizes: list[int], capacity: int, elites: list[Bins], seed: int, population: int = 6, generations: int = 12) -> list[Bins]:
    """The best two solutions after some generations, starting from ``elites`` of other islands."""
    rng = np.random.default_rng(seed)
    bound = -(-sum(sizes) // capacity)
    # Solutions stand beside their fitness, which is computed once for each.
    rated = lambda s: (fitness(s, sizes, capacity), s)
    by_fitness = operator.itemgetter(0)
    pool = [*elites, best_fit(list(range(len(sizes))), sizes, [], capacity)]
    if min(len(s) for s in pool) <= bound:
        return [s for _, s in sorted(map(rated, pool), key=by_fitness)[:2]]
    while len(pool) < population:
        pool.append(mutate(pool[-1], sizes, capacity, rng))
    ranking = sorted(map(rated, pool), key=by_fitness)
    for _ in range(generations):
        if len(ranking[0][1]) <= bound:
            break
        a, b = rng.choice(min(4, len(ranking)), 2, replace=False)
        child = crossover(ranking[a][1], ranking[b][1], sizes, capacity, rng)
        if rng.random() < 0.5:
            child = mutate(child, sizes, capacity, rng)
        ranking = sorted([*ranking, rated(child)], key=by_fitness)[:population]
    return [s for _, s in ranking[:2]]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Every document's token ids, end id included, as pieces of at most ``capacity``."""
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder()
        for batch in batches:
            rows: list[list] = [[], [], [], [], [], []]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(tokens.encode(text.as_py() or "").astype("<u4"), np.uint32(end_id))
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    for column, value in zip(rows, (doc_id, piece, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].astype(np.int32) if with_ids else None)):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
    return pieces if with_ids else pieces.drop("ids")


def pack(pieces: DataFrame, capacity: int, block_pieces: int = 2000, islands: int = 2, epochs: int = 2) -> DataFrame:
    """(uid, sequence_id, offset) of pieces (uid, length) shorter than the capacity."""
    blocks = max(1, round(pieces.count() / block_pieces))
    block = F.pmod(F.xxhash64("uid"), F.lit(blocks)).alias("block")
    dealt = pieces.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("length", "uid"))).alias("pieces"))
    none = F.array().cast("array<array<array<int>>>")
    state = dealt.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("pieces.length").alias("sizes"), none.alias("elites"))

    def island_epoch(epoch: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    best = evolve(row["sizes"], capacity, row["elites"], seed=hash((row["block"], row["island"], epoch)) % 2**32)
                    yield pa.RecordBatch.from_arrays([pa.array([row["block"]], pa.int64()), pa.array([row["island"]], pa.int32()), pa.array([row["sizes"]], pa.list_(pa.int64())), pa.array([best], pa.list_(pa.list_(pa.list_(pa.int32()))))], names=["block", "island", "sizes", "elites"])

        return run

    schema = "block long, island int, sizes array<long>, elites array<array<array<int>>>"
    # Islands are small tables but long work: their number, not their size, decides how many tasks they get.
    tasks = -(-blocks * islands // 8)
    for epoch in range(epochs):
        state = materialized(state.repartition(tasks, "block", "island").mapInArrow(island_epoch(epoch), schema))
        guests = state.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.slice("elites", 1, 1).alias("guests"))
        migrated = state.join(guests, ["block", "island"]).select("block", "island", "sizes", F.concat("elites", "guests").alias("elites"))
        best = state.groupBy("block").agg(F.min_by(F.get("elites", F.lit(0)), F.struct(F.size(F.get("elites", F.lit(0))), F.col("island"))).alias("bins"))
        state = migrated
    placed = best.join(dealt, "block").select("block", "pieces", F.posexplode("bins").alias("bin", "members"))
    members = F.transform("members", lambda i: F.get("pieces", i))
    placed = placed.select((F.shiftleft("block", 24) + F.col("bin")).alias("sequence_id"), members.alias("members"))
    offsets = F.transform("members", lambda m, i: F.struct(m["uid"].alias("uid"), F.aggregate(F.slice("members", 1, i), F.lit(0).cast("long"), lambda s, x: s + x["length"]).alias("offset")))
    return placed.select("sequence_id", F.explode(offsets).alias("m")).select("m.uid", "sequence_id", "m.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row per piece: document, piece number, its place in the document, length, checksum of its
    ids (and the ids themselves if asked for), and the sequence and offset it is packed at."""
    pieces = materialized(token_pieces(docs, tokenizer_path, capacity, end_id, with_ids).withColumn("uid", F.monotonically_increasing_id()))
    whole = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.col("uid"), "offset": F.lit(0).cast("long")})
    short = pieces.where(F.col("length") < capacity)
    return short.join(pack(short.select("uid", "length"), capacity), "uid").unionByName(whole).drop("uid")
