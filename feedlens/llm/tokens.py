"""Tokenizing whole texts with the ``tokenizers`` library at corpus scale.

These tokenizers never join characters across the end of a word, nor a letter with punctuation after it, so
the ids of a text are the ids of its pieces put together: "white space, then word", with a plain word cut from
the punctuation that follows. Each Python worker remembers the pieces it has met; only new ones go through
the library, all of a text in one call, which costs many times a lookup. A piece holding other white space than
the six ASCII characters could interact with its neighbours; texts with such a piece are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np
from pyspark.sql import SparkSession

from feedlens.llm.common import process_cache

#: A plain word ends at white space or at ASCII punctuation, but not at an apostrophe (as in "don't") nor at the
#: characters around the names of special tokens. The dotted capital I is no plain letter: in lower case it ends with an
#: accent, which joins what follows. Everything else reaches up to the next white space.
PIECE = re.compile(
    r"[\x20\x09-\x0D]*[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u012F\u0131-\u024F]+(?![^\x20\x09-\x0D!-&(-/:;=?@\[-`{}~])"
    r"|[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
)
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -​    　﻿]")
MAX_REMEMBERED = 1_000_000

#: A byte-level tokenizer takes such a piece as one word. It writes bytes as characters: those that Latin-1 prints
#: as they are there, the others from 256 on.
LATIN_WORD = re.compile(r" ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F]+")
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class TextEncoder:
    """Encodes texts to arrays of unsigned little-endian ids, 2 bytes wide if the vocabulary fits."""

    def __init__(self, definition: str):
        # Spark runs one task per core; the library's own threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        parts = json.loads(definition)
        splits = parts["pre_tokenizer"] or {}
        byte_level = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits["add_prefix_space"]
        special_words = any(token["content"].strip().isalpha() for token in parts["added_tokens"])
        #: The library's model, if plain words can go straight to it: the steps before it cost more than the model.
        self.model = self.tokenizer.model if byte_level and not parts["normalizer"] and not special_words else None

    def word(self, text: str) -> list[int]:
        return [token.id for token in self.model.tokenize(text.encode().decode("latin-1").translate(BYTE_SIGNS))]

    def library(self, texts: list[str]) -> list[bytes]:
        plain = [self.model is not None and LATIN_WORD.fullmatch(t) is not None for t in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        rows = [self.word(t) if p else next(others).ids for t, p in zip(texts, plain)]
        code = "H" if self.kind.itemsize == 2 else "I"
        return [struct.pack(f"<{len(ids)}{code}", *ids) for ids in rows]

    def encode(self, text: str) -> np.ndarray:
        pieces = PIECE.findall(text)
        new = list(set(pieces).difference(self.known))
        if new and OTHER_SPACE.search("".join(new)):
            return np.frombuffer(self.library([text])[0], dtype=self.kind)
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known.clear()
            new = list(set(pieces))
        self.known.update(zip(new, self.library(new)))
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype=self.kind)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def shared_encoder(spark: SparkSession, path: str):
    """A function for tasks that returns the worker's encoder. The tokenizer's file is read once on
    the driver and broadcast, so executors need no copy of it."""
    definition = spark.sparkContext.broadcast(read_definition(path))
    name = f"{path}:{hash(definition.value)}"

    def encoder() -> TextEncoder:
        cache = process_cache("encoders")
        if name not in cache:
            cache[name] = TextEncoder(definition.value)
        return cache[name]

    return encoder
