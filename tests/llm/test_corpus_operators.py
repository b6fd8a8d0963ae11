import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.llm import fingerprints, licenses, line_dedup, mixing, near_dedup, packing, quality_model, quality_rules, substring_dedup, token_files
from feedlens.llm.graph import components
from helpers import documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(path, text, end_id):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_special_tokens_and_pieces_as_the_library_has_them():
    from feedlens.llm.tokens import TextEncoder, read_definition

    for path in (WORD_BPE, BYTE_BPE):
        encoder = TextEncoder(read_definition(path))
        for text in ("a <|startoftext|> b", "a  <|endoftext|>\n\n b", "<|endoftext|>", "x<|endoftext|>y  ", "\u0130. x\u0130, y", " don't\tstop "):
            assert [*encoder.encode(text), 1] == library_ids(path, text, 1), text


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_new_words_of_a_text_go_through_the_library_once(path, monkeypatch):
    """Whatever punctuation follows them; ids stay those of the whole text."""
    from feedlens.llm.tokens import TextEncoder, read_definition

    encoder, calls = TextEncoder(read_definition(path)), []
    monkeypatch.setattr(encoder, "library", lambda texts, encode=encoder.library: (calls.append(texts), encode(texts))[1])
    text = "one two, three. two; one? (two) three... don't, x,y a3.5, Été! naïve_one <|endoftext|>, one<|endoftext|>two.\n\n  'tis one's, e\u0301, =\u0338,\u0338"
    tokenizer = Tokenizer.from_file(path)
    assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(calls) == 1 and len([piece for piece in calls[0] if "three" in piece]) == 1
    assert encoder.encode("one two. three, two").tolist() == tokenizer.encode("one two. three, two", add_special_tokens=False).ids
    assert [p for texts in calls[1:] for p in texts] == []


def test_plain_words_skip_the_steps_before_the_model(monkeypatch):
    """Words with every Latin letter, after a space and without one."""
    from feedlens.llm.tokens import LATIN_WORD, TextEncoder, read_definition

    encoder, tokenizer, words = TextEncoder(read_definition(BYTE_BPE)), Tokenizer.from_file(BYTE_BPE), []
    monkeypatch.setattr(encoder, "word", lambda text, word=encoder.word: (words.append(text), word(text))[1])
    letters = [chr(i) for i in range(65, 0x250) if LATIN_WORD.fullmatch(chr(i))]
    for text in [f"{space}x{letter}y{letter}" for letter in letters for space in ("", " ")]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert len(words) == 2 * len(letters)
    encoder.encode("\nnext don't 5")
    assert len(words) == 2 * len(letters)


# Mixing -------------------------------------------------------------------------------------------


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, prose(i, 20 + i % 50), "abcd"[min(3, i % 7)]) for i in range(600)] + [(1000 + i, prose(i, 30), None) for i in range(40)]
    run = lambda: mixing.fair_schedule(documents(spark, rows), mixing.repeating_weights((5, 2, 1)), 1.5, 2)
    out = run().collect()
    assert len(out) == len(rows)
    sizes, targets, taken = collections.Counter(), {}, collections.Counter()
    for r in out:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= 70
    # Sources below twice their size share by weight: a 5, b 2, c 1, d 5, null 2.
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    levels = {targets[s] / weights[s] for s in targets if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(levels) - min(levels) < 1e-6 * max(levels)
    again = {(r.doc_id, r.copies) for r in run().collect()}
    assert again == {(r.doc_id, r.copies) for r in out}


def test_mix_stream_is_sorted_and_whole(spark, odd_docs, no_docs):
    stream = mixing.mix_sources(odd_docs, F.lit(1.0), share=2.0, max_epochs=2)
    assert stream.columns == odd_docs.columns
    got = collections.Counter(r.text for r in stream.collect() if (r.text or "").strip())
    want = collections.Counter(r[1] for r in odd_rows() if (r[1] or "").strip())
    assert got == {text: 2 * n for text, n in want.items()}
    assert mixing.fair_schedule(no_docs, F.lit(1.0)).count() == 0


# Quality ------------------------------------------------------------------------------------------


def test_text_measures_match_brute_force(spark, odd_docs, no_docs):
    again = prose(5, 30)
    rows = odd_rows() + [(20, f"{again}\n{again}\n#$ %\n\n{again}"), (21, "be " * 50), (22, prose(6, 30) + " " + prose(6, 12))]
    got = collections.defaultdict(list)
    for r in quality_rules.judge(documents(spark, rows)).collect():
        got[r.doc_id].append(r)
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        r = got[doc_id][0]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge(odd_docs).count() == len(odd_rows())
    assert quality_rules.judge(no_docs).count() == 0


def test_rule_order_never_changes_the_verdict(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    rows = [(i, (prose(i, 40) if i % 3 else "LOOK!! " * 3 + prose(i, 30).replace(" ", "## ")).translate(letters)) for i in range(60)]
    forward = quality_rules.judge(documents(spark, rows))
    backward = quality_rules.judge(documents(spark, rows), dict(reversed(quality_rules.RULES.items())))
    verdicts = lambda df: {r.doc_id: r.kept for r in df.collect()}
    assert verdicts(forward) == verdicts(backward) == {i: bool(i % 3) for i in range(60)}


def test_cheap_rules_come_first_at_equal_rejections(spark):
    """Three rules that reject the same documents; the first two do far more work than the last."""
    docs = documents(spark, [(i, prose(i, 300) + ("!" if i % 2 else "")) for i in range(200)])
    slow = "length(regexp_replace(repeat(text, {n}), '[^!]+', '')) > 0"
    rules = {"slowest": slow.format(n=40), "slow": slow.format(n=8), "cheap": "text LIKE '%!'"}
    assert quality_rules.cascade_order(quality_rules.text_measures(docs), rules, repeats=20) == ["cheap", "slow", "slowest"]


def test_quality_model_learns_held_out_labels(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 60) if i % 4 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(800)], "doc_id long, quality int, toxic int")
    model = quality_model.train_quality_model(documents(spark, rows), labels, max_train_docs=300)
    scored = quality_model.score_quality(documents(spark, rows), model).where(quality_model.held_out_row(F.col("doc_id"))).collect()
    assert len(scored) > 100
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in scored]) > 0.95
    odd = quality_model.score_quality(odd_docs, model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score <= 1 for r in odd)
    unlabelled = quality_model.train_quality_model(no_docs, labels.limit(0))
    assert quality_model.score_quality(no_docs, unlabelled).count() == 0


# Tokens -------------------------------------------------------------------------------------------


def test_elias_fano_round_trip():
    rng = np.random.default_rng(3)
    for values in ([], [0], [5, 5, 5], np.cumsum(rng.integers(0, 3000, 5000)), [0, 1 << 40, (1 << 62) + 5]):
        head, blocks = token_files.EliasFano.encode(np.array(values, dtype=np.uint64)).parts()
        back = token_files.EliasFano.from_parts(head, b"".join(blocks))
        assert back.values().tolist() == [int(v) for v in values]
        for i in range(0, len(values), 37):
            assert back.select(i) == int(values[i])


def test_token_files_hold_the_library_ids(spark, odd_docs, no_docs, tmp_path):
    manifest = token_files.write_token_files(odd_docs, WORD_BPE, str(tmp_path / "out"), end_id=1)
    got = sorted(((r.start, r.n_tokens, r.ids_crc32, r.doc_id) for r in token_files.read_token_files(manifest).collect()))
    assert len(got) == len(odd_rows())
    ids = [r[3] for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    texts = {r[0]: r[1] for r in odd_rows()}
    at = 0
    for start, n, checksum, doc_id in got:
        want = library_ids(WORD_BPE, texts[doc_id], 1)
        assert (start, n, checksum) == (at, len(want), crc(want))
        at += n
    first = manifest.orderBy("part").first()
    opened = token_files.TokenFile(first["path"])
    assert opened.document(0).tolist() == library_ids(WORD_BPE, texts[opened.doc_ids()[0]], 1)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, WORD_BPE, str(tmp_path / "none"))).count() == 0


def test_packing_is_gapless_and_tight(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 10 + 7 * i % 600)) for i in range(200)]
    out = packing.pack_documents(documents(spark, rows), BYTE_BPE, 1024, 2, with_ids=True).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in out:
        assert r.length == len(r.ids) <= 1024 and r.ids_crc32 == crc(r.ids)
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in rows:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == library_ids(BYTE_BPE, text, 2)
        assert all(r.length == 1024 for r in pieces[1:])
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len(by_sequence) <= 1.02 * sum(r.length for r in out) / 1024 + 1
    assert packing.pack_documents(odd_docs, BYTE_BPE).select("doc_id").distinct().count() == 10
    assert packing.pack_documents(no_docs, BYTE_BPE).count() == 0


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 900, 300).tolist()
    a, b = (packing.mutate(packing.best_fit(list(range(300)), sizes, [], 1024), sizes, 1024, rng) for _ in range(2))
    child = packing.crossover(a, b, sizes, 1024, rng)
    assert sorted(i for x in child for i in x) == list(range(300))
    assert max(sum(sizes[i] for i in x) for x in child) <= 1024


def test_the_fitness_of_a_solution_is_computed_once(monkeypatch):
    seen, fitness = [], packing.fitness
    monkeypatch.setattr(packing, "fitness", lambda bins, *a: (seen.append(bins), fitness(bins, *a))[1])
    best = packing.evolve(np.random.default_rng(5).integers(300, 900, 300).tolist(), 1024, [], seed=1, population=6, generations=12)
    assert len(best) == 2 and len(seen) == 6 + 12


# De-duplication -----------------------------------------------------------------------------------


def test_repeated_passages_go_once(spark, odd_docs, no_docs):
    passage = "\n".join(prose(100 + i, 8) for i in range(12))
    rows = [(i, f"{prose(200 + i, 9)}\n{passage}\n{prose(300 + i, 9)}") for i in range(1, 5)] + [(9, "\n".join(prose(400 + i, 9) for i in range(8)))]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(spark, rows)).collect()}
    texts = dict(rows)
    assert out[1].text == texts[1] and out[9].text == texts[9]
    for i in (2, 3, 4):
        assert out[i].n_removed_lines >= 6
        kept = out[i].text.split("\n")
        assert len(kept) + out[i].n_removed_lines == 14
        assert kept[0] == texts[i].split("\n")[0] and kept[-1] == texts[i].split("\n")[-1]
    odd = line_dedup.remove_repeated_passages(odd_docs)
    assert odd.count() == len(odd_rows()) and odd.agg(F.sum("n_removed_lines")).first()[0] == 0
    assert odd.where("doc_id = 1").first().text is None
    assert line_dedup.remove_repeated_passages(no_docs).count() == 0


def test_short_passages_go_whatever_surrounds_them(spark):
    line = lambda i: prose(2000 + i, 8)
    rows, want = [], {}
    for n in range(2, 7):
        for k in range(8):
            at = 1000 * n + 40 * k
            passage = [line(at + i) for i in range(n)]
            for copy in range(2):
                before, after = line(at + 10 + copy), line(at + 20 + copy)
                rows.append((len(rows), "\n".join([before, *passage, after])))
                want[len(rows) - 1] = (f"{before}\n{after}", n) if copy else (rows[-1][1], 0)
    heading = line(1)
    more = [f"{line(2)}\n{heading}\n\n{line(3)}", f"{line(4)}\n{heading}\n\n{line(5)}", "be\nbe\nbe", "to\nto\nto\nto"]
    for text, left in zip(more, [*more[:3], "to\nto"]):
        rows.append((len(rows), text))
        want[len(rows) - 1] = (left, text.count("\n") - left.count("\n"))
    out = line_dedup.remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in out} == want


def test_copies_of_whole_documents_leave_the_corpus(spark):
    rows = [(10 * n + copy, "\n".join(prose(3000 + 50 * n + i, 8) for i in range(n))) for n in (2, 3, 5, 10, 30) for copy in range(3)]
    kept = corpus_pipeline.without_repeated_passages(spark, documents(spark, rows), "").collect()
    assert {r.doc_id: r.text for r in kept} == {i: text for i, text in rows if i % 10 == 0}


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    rows = []
    for group in range(12):
        base = prose(500 + group, 120).split()
        for copy in range(2 + 8 * (group % 3 == 0)):
            words = list(base)
            for k in range(copy % 5):
                words[(17 * copy + 29 * k) % 120] = f"edit{copy}x{k}"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, t) for i, t in enumerate(["one two", "ONE two", "", None])]
    sets = {}
    for doc_id, text in rows:
        w = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    out = near_dedup.near_duplicates(documents(spark, rows), n_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    odd = {r.doc_id: r for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert odd[5].component_id == 4 and not odd[5].kept and odd[2].kept and odd[1].n_shingles == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_a_large_group_of_merely_similar_texts_gives_few_rows(spark, monkeypatch):
    """Edited copies of one text, at most two of them linked: links and rows stay below the members."""
    rng = np.random.default_rng(4)
    base = prose(700, 300, 10**9).split()
    texts = []
    for i in range(400):
        words = list(base)
        for at in rng.choice(300, 7, replace=False):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    texts.append(texts[0].replace(" ", " changed ", 1))
    rows = {}
    join = near_dedup.joining_links

    def counted(blocks, *args):
        links = join(blocks, *args)
        rows.update(members=blocks.selectExpr("sum(size(members))").first()[0], links=links.count())
        return links

    monkeypatch.setattr(near_dedup, "joining_links", counted)
    out = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents(spark, enumerate(texts)), n_words=4).collect()}
    assert out[400] == 0 and len(set(out.values())) == 400
    assert rows["links"] <= 401 and (rows["members"] or 0) <= 401 * 48


def test_near_copies_of_widely_shared_paragraphs_meet(spark):
    rng = np.random.default_rng(9)
    paragraphs = [prose(600 + i, 100) for i in range(24)]
    texts = [" ".join(paragraphs[i] for i in rng.choice(24, 6, replace=False)) for _ in range(500)]
    copies = {1000 + i: texts[i].replace(" ", " changed ", 1) for i in range(0, 500, 5)}
    out = near_dedup.near_duplicates(documents(spark, [*enumerate(texts), *copies.items()]), n_words=4).collect()
    component = {r.doc_id: r.component_id for r in out}
    assert [i for i in copies if component[i] != component[i - 1000]] == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({got[i] for i in range(41)}) == 1 and len({got[i] for i in range(100, 120)}) == 1
    assert got[0] != got[100] and len(got) == 61


def test_repeated_substrings_match_brute_force(spark, odd_docs, no_docs):
    shared = prose(700, 45)
    rows = [(i, f"{prose(710 + i, 30)} {shared} {prose(740 + i, 25)}") for i in range(6)] + [(50, "be " * 60), (51, prose(4, 60) + " " + prose(4, 60)), (52, shared[: len(shared) // 2]), (53, None), (54, "")]
    seen, want = set(), {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    out = substring_dedup.remove_repeated_substrings(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in out} == want
    odd = {(r.doc_id, r.n_removed) for r in substring_dedup.remove_repeated_substrings(odd_docs).collect()}
    assert (4, 0) in odd and (5, 50) in odd and (None, 0) in odd
    assert substring_dedup.remove_repeated_substrings(no_docs).count() == 0


# Fingerprints and licenses --------------------------------------------------------------------------


def test_fingerprints_follow_the_text(spark, odd_docs, no_docs):
    rows = [(10 * i, prose(800 + i, 150)) for i in range(30)] + [(305, prose(800, 150))]
    out = {r.doc_id: r for r in fingerprints.fingerprint_stability(documents(spark, rows)).collect()}
    texts = dict(rows)
    order = sorted(texts)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        n = len(texts[doc_id])
        edited = texts[doc_id][: n - n // 4] + texts[after][: n // 4]
        assert out[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert out[doc_id].n_chars == n
    assert out[0].fingerprint == out[305].fingerprint and out[0].n_near == 1
    assert np.mean([r.near_edited for r in out.values()]) > np.mean([r.near_next for r in out.values()]) + 0.15
    assert fingerprints.fingerprint_stability(odd_docs).count() == len(odd_rows()) - 1
    assert fingerprints.fingerprint_stability(no_docs).count() == 0


def test_block_tables_find_every_near_fingerprint(spark):
    rng = np.random.default_rng(8)
    base = int(rng.integers(-(2**62), 2**62))
    values = [base]
    for flips in (1, 2, 3, 3, 4, 6):
        mask = sum(1 << int(b) for b in rng.choice(63, flips, replace=False))
        values.append(base ^ mask)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.fingerprint: r.n_near for r in fingerprints.within_radius(table, table, radius=3).collect()}
    assert got == {v: sum(bin((v ^ u) & (2**64 - 1)).count("1") <= 3 for u in values) for v in values}


def test_license_places_and_changed_notices(spark, odd_docs, no_docs):
    rows = [
        (1, "Intro. GNU General\nPublic License, and CC BY-NC 4.0; cc_by"),
        (2, "Permission is hereby granted, free of charge, to any persn obtaining a copi of this"),
        (3, "the omit license and apache licenses"),
        (4, None),
    ]
    out = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert (out[1].n_base, out[1].first_word, out[1].last_word, out[1].base_labels) == (3, 1, 11, "cc-by,gpl")
    assert out[2].base_labels == "" and out[2].labels == "mit" and out[2].spans[0].errors == 2 and 0 < out[2].score < 1
    assert out[3].n_base == 0 and out[3].n_words == 6 and out[3].first_word is None
    assert (out[4].n_words, out[4].score, out[4].labels) == (0, 0.0, "")
    assert licenses.scan_licenses(odd_docs).count() == len(odd_rows())
    assert licenses.scan_licenses(no_docs).count() == 0


def test_notices_in_a_row_are_all_found():
    # The misspelled notices are made up for this test.
    notice = "released under the mit license"
    row = [notice.replace("under", "undr"), notice, notice.replace("released", "releasd").replace("license", "licence"), notice]
    found = licenses.Scanner(licenses.PHRASES, licenses.NOTICES, 0.08).scan(" ".join(row))[-1]
    assert [(f["first_word"], f["last_word"], f["errors"]) for f in found] == [(0, 4, 1), (5, 9, 0), (10, 14, 2), (15, 19, 0)]


def test_errors_in_a_license_name_are_another_license(spark):
    rows = [(1, "Released under the MPL license"), (2, "released under the NIST license"), (3, "relaesed under the MIT license"), (4, "All rights reserved")]
    out = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert out == {1: "", 2: "", 3: "mit", 4: ""}
