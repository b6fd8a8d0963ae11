import itertools
import random
import re

from feedlens.llm import filter_audit
from helpers import documents, odd_rows, prose, with_clashing_columns


def failed_filters(text, doc_id, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and first[text] < doc_id,
    }
    return {f for f, fails in rules.items() if fails}


def by_hand(docs, labels):
    rows = [(r.source or "", r.doc_id, r.text or "") for r in docs.collect()]
    first = {}
    for _, i, text in rows:
        first[text] = min(first.get(text, i), i) if i is not None and first.get(text) is not None else first.get(text) if i is None else i
    good = {r.doc_id for r in labels.collect() if r.quality == 1} - {None}
    toxic = {r.doc_id for r in labels.collect() if r.toxic == 1} - {None}
    out = {}
    for part in {r[0] for r in rows}:
        of_part = [(failed_filters(t, i, first), i in good, i in toxic) for p, i, t in rows if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = of_part
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f in d[0] for d in of_part) - len(gone), sum(d[0] == {f} for d in of_part), sum(d[1] for d in gone), sum(d[2] for d in gone)
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


def assert_as_by_hand(docs, labels):
    rows = filter_audit.audit_filters(docs, labels).collect()
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in rows}
    assert len(got) == len(rows)
    assert got == by_hand(docs, labels)


def test_every_order_matches_a_run_of_the_filters(spark):
    """Texts are made up so that every combination of failures occurs."""
    rng = random.Random(3)
    rows = []
    for i in range(240):
        text = prose(rng.randrange(150), rng.choice([20, 60, 90]), rng.choice([15, 5000]))
        text = text.upper() if rng.random() < 0.3 else text
        rows.append((i, text + (" #" if rng.random() < 0.3 else ""), rng.choice(["web", "book", None])))
    labels = spark.createDataFrame([(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 240, 2)], "doc_id long, quality int, toxic int")
    assert_as_by_hand(documents(spark, rows), labels)


def test_odd_rows_and_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([(4, 1, None), (4, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert_as_by_hand(with_clashing_columns(documents(spark, odd_rows())), labels)
    assert filter_audit.audit_filters(no_docs, labels).count() == 0


def test_documents_are_never_broadcast(spark, no_docs):
    """However small their files look: the expanded tables have many rows per document."""
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    plan = filter_audit.audit_filters(no_docs, labels)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftAnti" in line or "LeftSemi" in line]
    assert len(joins) >= 2 and all("SortMergeJoin" in line for line in joins)
