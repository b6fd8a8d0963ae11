"""Encoding and decoding a corpus through a table of its distinct words.

A corpus repeats its words so often that almost all tokenizer work is repetition. Here words are gathered
with their places, every distinct word is encoded once, and its ids go back to all its places. Texts are decoded
by joining ids with the vocabulary, which is small enough to send to every worker. This needs a tokenizer
whose tokens never depend on what stands beyond white space, and whose decoded tokens are joined by spaces (one
without a decoder).

Documents stay in batches of some MB of text. A batch holds its own distinct words and, for every word of
its documents, the place in that list. So only distinct words per batch are shuffled, not occurrences, and they
travel in compressed groups: each word belongs to one of a fixed number of groups by its hash, so equal words of
all batches meet. The places stay in the batch's file in the shared checkpoint folder, where the task that puts the
batch together reads them.

Defined cases: null, empty and blank texts have no ids and decode to ''; rows with equal or null ids each give
a row; strings of special tokens in a text become their ids, as the library has it; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import materialized
from feedlens.llm.token_files import file_system
from feedlens.llm.tokens import MAX_REMEMBERED, read_definition

#: Text of one batch in bytes, and its number of documents.
BATCH_BYTES, BATCH_DOCS = 24 << 20, 50_000

#: Groups that distinct words are dealt to.
WORD_GROUPS = 256

GROUP = pa.struct([("word_group", pa.int32()), ("n", pa.int32()), ("places", pa.binary()), ("words", pa.binary())])
BATCHES = "batch long, doc_ids array<long>, n_words array<int>, codes binary, words array<struct<word_group int, n int, places binary, words binary>>"


def _slices(texts: pa.Array, batch_bytes: int) -> Iterator[tuple[int, int]]:
    """Neighbouring rows with at most ``batch_bytes`` of text; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = int(np.searchsorted(ends, before + batch_bytes, side="right"))
        last = max(first + 1, min(last, first + BATCH_DOCS))
        yield first, last
        first = last


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers compressed byte by byte: first the low bytes of all, then the next ones."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def _packed_codes(codes: np.ndarray) -> bytes:
    """Places in a list of distinct words that is in order of first appearance: a word's first one follows from
    those before it and is stored as 0."""
    first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return _packed(np.where(first, 0, codes + 1))


def _unpacked_codes(data: bytes, n: int) -> np.ndarray:
    stored = _unpacked(data, n).astype(np.int64)
    return np.where(stored == 0, np.cumsum(stored == 0) - 1, stored - 1)


def _word_groups(words: list[str]) -> list[dict]:
    """Distinct words by the hash of each, with their places in the list. The first group is always there."""
    group_of = np.array([zlib.crc32(w.encode()) % WORD_GROUPS for w in words], np.int32)
    order = np.argsort(group_of, kind="stable")
    edges = np.searchsorted(group_of[order], np.arange(WORD_GROUPS + 1))
    groups = []
    for group, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b or group == 0:
            text = "\n".join([words[i] for i in order[a:b]]).encode()
            groups.append({"word_group": group, "n": b - a, "places": _packed(np.diff(order[a:b], prepend=0)), "words": struct.pack("<I", len(text)) + pa.compress(text, "zstd", asbytes=True)})
    return groups


def _unpacked_words(data: bytes, n: int) -> list[str]:
    size = struct.unpack_from("<I", data)[0]
    return pa.decompress(data[4:], size, "zstd", asbytes=True).decode().split("\n") if n else []


def word_batches(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Documents in batches: the distinct words of each and, for every word in order, its place among them."""

    def split(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks:
            for first, last in _slices(block.column("text"), batch_bytes):
                part = block.slice(first, last - first)
                lists = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
                words = lists.flatten().dictionary_encode()
                codes = _packed_codes(words.indices.to_numpy(zero_copy_only=False).astype(np.int64))
                yield pa.RecordBatch.from_pydict(
                    {"batch": [number], "doc_ids": [part.column("doc_id")], "n_words": [pc.list_value_length(lists)], "codes": [codes], "words": [_word_groups(words.dictionary.to_pylist())]},
                    pa.schema([("batch", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())), ("codes", pa.binary()), ("words", pa.list_(GROUP))]),
                )
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, BATCHES)


def encode_words(groups: DataFrame, tokenizer_path: str) -> DataFrame:
    """Ids of the words of each row (path, word_group, n, places, words); every distinct word is encoded once.

    Equal words are in equal groups, which stand together in one task. Only a group with more than
    ``MAX_REMEMBERED`` distinct words has some encoded again.
    """
    definition = groups.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, bytes] = {}
        current = None
        for block in blocks:
            for path, group, n, places, packed in zip(*[block.column(c) for c in ("path", "word_group", "n", "places", "words")]):
                words = _unpacked_words(packed.as_py(), n.as_py())
                if group.as_py() != current or len(known) > MAX_REMEMBERED:
                    current, known = group.as_py(), {}
                new = [w for w in words if w not in known]
                known.update(zip(new, [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]))
                ids = [known[w] for w in words]
                sizes = np.array([len(i) // 4 for i in ids], np.uint32)
                yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "n": pa.array([len(words)], pa.int32()), "places": [places.as_py()], "sizes": [_packed(sizes)], "ids": [_packed(np.frombuffer(b"".join(ids), "<u4"))]})

    return groups.repartition("word_group").sortWithinPartitions("word_group").mapInArrow(encode, "path string, n int, places binary, sizes binary, ids binary")


def vocabulary(tokenizer_path: str) -> pa.Array:
    """The pieces of a tokenizer in order of their ids."""
    from tokenizers import Tokenizer

    pieces = Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True)
    by_id = {i: piece for piece, i in pieces.items()}
    return pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)], pa.string())


def decode_ids(ids: np.ndarray, n_tokens: np.ndarray, pieces: pa.Array) -> pa.Array:
    """Texts of documents whose ids stand one after another: each id's piece, with spaces between."""
    ends = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, pieces.take(pa.array(ids))), " ")


def _assemble(words: pa.Table, pieces: pa.Array) -> pa.Table:
    """Ids and decoded text of the documents of one batch from the ids of its words."""
    files, path = file_system(words["path"][0].as_py())
    batch = pq.read_table(path, filesystem=files, columns=["doc_ids", "n_words", "codes"])
    n_words = batch["n_words"].combine_chunks().flatten().to_numpy()
    codes = _unpacked_codes(batch["codes"][0].as_py(), int(n_words.sum()))
    packs = [(np.cumsum(_unpacked(r["places"], r["n"])), s := _unpacked(r["sizes"], r["n"]), _unpacked(r["ids"], int(s.sum()))) for r in words.to_pylist()]
    places, sizes, ids = [np.concatenate([p[i] for p in packs]).astype(np.int32) for i in range(3)]
    size_of, start_of = np.zeros((2, len(places)), np.int32)
    size_of[places], start_of[places] = sizes, np.cumsum(sizes) - sizes

    lengths = size_of[codes]
    before = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    at = np.repeat(start_of[codes] - before[:-1], lengths) + np.arange(before[-1], dtype=np.int32)
    tokens = ids[at]
    ends = before[np.concatenate([[0], np.cumsum(n_words)])]
    n_tokens = np.diff(ends)
    return pa.table(
        {
            "doc_id": batch["doc_ids"].combine_chunks().flatten(),
            "n_tokens": n_tokens.astype(np.int64),
            "ids": pa.Array.from_buffers(pa.binary(), len(n_words), [None, pa.py_buffer(ends * 4), pa.py_buffer(tokens.astype("<u4"))]),
            "decoded": decode_ids(tokens, n_tokens, pieces),
        }
    )


def recode_documents(docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per document: n_tokens, its ids (little-endian, 4 bytes each) and the text decoded from them."""
    batches = materialized(word_batches(docs, batch_bytes), compression="zstd", rows_per_file=1)
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_path))
    encoded = encode_words(batches.select(F.col("_metadata.file_path").alias("path"), F.inline("words")), tokenizer_path)
    return encoded.groupBy("path").applyInArrow(lambda words: _assemble(words, pieces.value), "doc_id long, n_tokens long, ids binary, decoded string")
