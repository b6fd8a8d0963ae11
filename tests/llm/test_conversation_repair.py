"""All conversations here are made up for the tests; many are broken on purpose."""

import itertools
import random
import re

from feedlens.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string"


def all_repairs(turns):
    """Every way to edit a few turns into a whole conversation, with at most two inserted turns in a row."""
    found = []

    def go(at, roles, letters, cost):
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, letters))
        else:
            extra = 3 if turns[at].isupper() else 0
            go(at + 1, roles, letters + "D", cost + 4)
            if turns[at] != "x":
                go(at + 1, roles + turns[at].lower(), letters + "K", cost + extra)
                for role in "ua":
                    go(at + 1, roles + role, letters + "R", cost + 3 + extra)
        if not letters.endswith("II"):
            for role in "ua":
                go(at, roles + role, letters + "I", cost + 3)

    go(0, "", "", 0)
    return min(found)


def test_cheapest_repair_is_the_first_of_all_cheapest():
    rng = random.Random(8)
    short = ["".join(t) for n in range(3) for t in itertools.product("suaoSUAOx", repeat=n)]
    for turns in short + ["".join(rng.choices("suaoSUAOxuaua", k=3)) for _ in range(60)]:
        cost, letters, sources, roles = cr.cheapest_repair(turns)
        assert (cost, letters) == all_repairs(turns), turns
        initials = "".join(r[:1] or turns[s].lower() for s, r in zip(sources, roles))
        assert re.fullmatch("(s?(ua)+)?", initials)


def test_a_very_long_conversation_is_solved():
    turns = "".join(random.Random(1).choices("suaoSUAOxuaua", k=20_000))
    cost, letters, _, _ = cr.cheapest_repair(turns)
    assert len(letters) - letters.count("I") == len(turns) and cost > 0


def repaired(spark, rows):
    report, turns = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    texts = {}
    for r in turns.orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in report.collect()}, texts


def test_faults_edits_and_texts(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "and then"), (2, 5, "user", " \n"), (2, 6, "user", "Two?"),
        (3, 4, "user", ""),
        (4, None, "tool", "42."), (4, 1, "assistant", "Yes."),
    ]
    report, texts = repaired(spark, rows)
    facts = lambda i: (report[i].gaps, report[i].blank, report[i].duplicate, report[i].truncated, report[i].illegal, report[i].cost, report[i].audit)
    assert facts(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert texts[1] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert facts(2) == (3, 1, 1, 1, 2, 14, "KDKDKI")
    assert texts[2] == [("user", "One?"), ("assistant", "and then"), ("user", "Two?"), ("assistant", "")]
    assert facts(3) == (0, 1, 0, 0, 0, 4, "D") and 3 not in texts
    assert facts(4) == (0, 0, 0, 0, 1, 3, "RK")
    assert texts[4] == [("user", "42."), ("assistant", "Yes.")]


def test_nulls_repeated_rows_and_extra_columns(spark):
    rows = [(None, 1, "user", "A."), (None, 1, "user", "A."), (None, 2, None, None), (7, None, None, "B."), (7, None, "user", None)]
    report, texts = repaired(spark, rows)
    assert report[None].duplicate == report[None].blank == 1 and report[None].gaps == 0
    assert texts[None] == [("user", "A."), ("assistant", "")]
    assert report[7].blank == 1
    extra = spark.createDataFrame([(1, 0, "user", "A.", "x", "y", "z")], SCHEMA + ", place string, digest string, fault string")
    assert cr.repair_conversations(extra)[0].first().audit == "KI"
    empty = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty[0].count() == empty[1].count() == 0
