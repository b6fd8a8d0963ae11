"""Tokenized corpus files: all ids of many documents in one array, with Elias-Fano boundaries.

A file holds, in this order: the token ids (little-endian, 2 or 4 bytes each), the ends of the
documents and their ids as Elias-Fano sequences, a JSON footer that says where each part lies, and the
footer's length in 8 bytes. An Elias-Fano sequence stores n rising numbers below u in about
2 + log2(u / n) bits each; samples of its bit vector let ``select`` find any number without reading
the rest.

Documents are range-partitioned and sorted by id, and each task writes one file, so the files in order
hold the corpus in order. A task that runs again writes a new file; only files listed in the result
of the write belong to the corpus.

Defined cases: null and empty texts have only the end id; null ids come first; rows with equal ids
are ordered by a hash of their texts; other columns are ignored; an empty table gives no documents.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import materialized
from feedlens.llm.tokens import shared_encoder

SAMPLE = 256


class EliasFano:
    """A non-decreasing sequence of non-negative integers below 2**63."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        universe = int(values[-1]) + 1 if n else 1
        low_bits = max(0, (universe // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4" if len(bits) < 1 << 32 else "<u8"))

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, dtype=np.uint64)
        start, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 : start % 8 + end - start]
        return (bits.reshape(count, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return ((ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(0, self.n)

    def select(self, i: int) -> int:
        """The i-th number, from the nearest sampled position on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        left = i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + SAMPLE], bitorder="little")[skip:])
            if left < len(ones):
                place = byte * 8 + skip + int(ones[left])
                return ((place - i) << self.low_bits) | int(self._low(i, 1)[0])
            left -= len(ones)
            byte, skip = byte + SAMPLE, 0

    def parts(self) -> tuple[dict, list[bytes]]:
        blocks = [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        return {"n": self.n, "low_bits": self.low_bits, "sizes": [len(b) for b in blocks], "sample_bytes": self.samples.itemsize}, blocks

    @classmethod
    def from_parts(cls, head: dict, data: bytes) -> EliasFano:
        a, b, _ = head["sizes"]
        return cls(head["n"], head["low_bits"], np.frombuffer(data[:a], np.uint8), np.frombuffer(data[a : a + b], np.uint8), np.frombuffer(data[a + b :], f"<u{head['sample_bytes']}"))


def file_system(uri: str):
    """The file system of a path or URI, and the path within it."""
    from pyarrow import fs

    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int = 1) -> DataFrame:
    """Encode every text, append ``end_id``, and write the files under ``out_dir`` in order of
    ``doc_id``. Returns one row per file: part, path, n_docs, n_tokens and the tokens before it."""
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        tokens = encoder()
        end = np.array([end_id], dtype=tokens.kind).tobytes()
        files, folder = file_system(out_dir)
        files.create_dir(folder, recursive=True)
        ids: list[int | None] = []
        sizes: list[int] = []
        with files.open_output_stream(f"{folder}/{name}") as out:
            while batch is not None:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    row = tokens.encode(text.as_py() or "")
                    out.write(row.tobytes() + end)
                    ids.append(doc_id)
                    sizes.append(len(row) + 1)
                batch = next(batches, None)
            known = [i for i in ids if i is not None]
            base = known[0] if known else 0
            heads, position = {}, sum(sizes) * tokens.kind.itemsize
            for key, sequence in (("ends", np.cumsum(sizes)), ("ids", np.array([i - base for i in known], dtype=np.uint64))):
                heads[key], blocks = EliasFano.encode(sequence).parts()
                heads[key]["at"] = position
                for block in blocks:
                    out.write(block)
                    position += len(block)
            footer = json.dumps({"id_bytes": tokens.kind.itemsize, "null_ids": len(ids) - len(known), "first_id": base, **heads}).encode()
            out.write(footer + struct.pack("<Q", len(footer)))
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{out_dir.rstrip('/')}/{name}"], "n_docs": [len(ids)], "n_tokens": [sum(sizes)]})

    order = ["doc_id", "text_key"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    written = materialized(rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, "part long, path string, n_docs long, n_tokens long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


class TokenFile:
    """Random access to one file of token ids."""

    def __init__(self, path: str):
        files, where = file_system(path)
        self.file = files.open_input_file(where)
        size = self.file.size()
        length = struct.unpack("<Q", self.file.read_at(8, size - 8))[0]
        self.head = json.loads(self.file.read_at(length, size - 8 - length))
        self.kind = np.dtype(f"<u{self.head['id_bytes']}")
        self.ends = self._sequence("ends")

    def _sequence(self, key: str) -> EliasFano:
        head = self.head[key]
        return EliasFano.from_parts(head, self.file.read_at(sum(head["sizes"]), head["at"]))

    def doc_ids(self) -> list[int | None]:
        base = self.head["first_id"]
        return [None] * self.head["null_ids"] + [base + int(v) for v in self._sequence("ids").values()]

    def tokens(self, first: int, end: int) -> np.ndarray:
        width = self.kind.itemsize
        return np.frombuffer(self.file.read_at((end - first) * width, first * width), dtype=self.kind)

    def document(self, i: int) -> np.ndarray:
        return self.tokens(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def read_token_files(manifest: DataFrame, block_tokens: int = 1 << 20) -> DataFrame:
    """One row per document of the files: its id, first token in the whole corpus, length, and the
    CRC-32 of its ids as 4-byte numbers. Each task reads one file, block by block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = TokenFile(row["path"])
                ids, ends = source.doc_ids(), source.ends.values().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                at = 0
                while at < len(ids):
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + block_tokens, "right")))
                    block = source.tokens(int(starts[at]), int(ends[to - 1])).astype("<u4")
                    edges = [(int(a - starts[at]), int(b - starts[at])) for a, b in zip(starts[at:to], ends[at:to])]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids[at:to], pa.int64()),
                        "start": pa.array(starts[at:to] + row["first_token"]),
                        "n_tokens": pa.array(ends[at:to] - starts[at:to]),
                        "ids_crc32": pa.array([zlib.crc32(block[a:b]) for a, b in edges], pa.int64()),
                    })
                    at = to

    files = max(1, manifest.count())
    return manifest.select("path", "first_token").repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
