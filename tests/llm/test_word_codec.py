import collections
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm import word_codec
from helpers import documents, prose

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_as_library(docs, **options):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    want = collections.Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    got = collections.Counter((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in word_codec.recode_documents(docs, WORD_BPE, **options).collect())
    assert got == want


def test_same_ids_and_text_as_the_library(spark, odd_docs):
    assert_as_library(odd_docs)


def test_texts_with_special_tokens_and_unusual_characters(spark):
    texts = ["a <|startoftext|> b", "a<|endoftext|>b's 12'", "x\x1cy\xa0z ́", "\xa0", "日本語 😀 İ ΣΑΣ", "e ́", "<|STARTOFTEXT|>", "a\x00b", "don't DON'T"]
    assert_as_library(documents(spark, list(enumerate(texts))))


def test_only_blank_texts_and_no_texts(spark, no_docs):
    assert_as_library(documents(spark, [(1, ""), (2, None), (3, " \n")]))
    assert word_codec.recode_documents(no_docs, WORD_BPE).count() == 0


def test_documents_are_split_into_batches_of_limited_size(spark):
    docs = documents(spark, [(i, prose(i, 5 + 37 * (i % 9))) for i in range(60)] + [(99, prose(99, 3000))]).coalesce(1)
    batches = word_codec.word_batches(docs, batch_bytes=2000).select("batch", "doc_ids").collect()
    assert len({b.batch for b in batches}) == len(batches) > 10
    assert [99] in [b.doc_ids for b in batches]
    assert_as_library(docs, batch_bytes=2000)


def test_ids_decode_through_the_vocabulary():
    tokenizer = Tokenizer.from_file(WORD_BPE)
    rows = [tokenizer.encode(prose(i, 20 * i), add_special_tokens=False).ids for i in range(5)]
    decoded = word_codec.decode_ids(np.array(sum(rows, []), "<u4"), np.array([len(r) for r in rows]), word_codec.vocabulary(WORD_BPE))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False) for ids in rows]


def test_places_of_words_stay_in_the_files_of_their_batches(spark):
    docs = documents(spark, [(i, prose(i, 50)) for i in range(20)])
    plan = word_codec.recode_documents(docs, WORD_BPE)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "codes" not in plan


def test_words_travel_in_a_fixed_number_of_groups(spark):
    docs = documents(spark, [(i, prose(i, 3000, 10**6)) for i in range(20)]).coalesce(1)
    (batch,) = word_codec.word_batches(docs).collect()
    assert sum(g.n for g in batch.words) > 50_000 and len(batch.words) <= word_codec.WORD_GROUPS
