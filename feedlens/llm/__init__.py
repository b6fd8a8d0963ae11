"""Corpus preparation for language-model training: filtering, de-duplication, mixing, packing
and tokenized output of a ``documents`` table (doc_id, text, lang, source, n_chars).

Each module holds one operator, DataFrame in and DataFrame out; ``feedlens.llm.jobs`` applies them
to the tables of a folder.
"""
