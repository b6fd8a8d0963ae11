"""Finding and repairing broken conversations with the fewest edits.

A whole conversation has roles ``(s?(ua)+)?``: perhaps a system turn, then user and assistant in turn. Blank
turns and repeated ones must go; cut-off ones may stay at a price. What to keep, delete, relabel or insert is a
shortest path through a lattice of (turns read, last role written), with a small whole number as the length of
each edit.

The path is found by auction: every node has a price, never more than the length of an arc plus the price at its
end. A path grows along an arc that is exactly that long ("tight"); where none is, the node's price rises to the
cheapest offer and the path steps back. Start nodes are taken from the last turn to the first, so each path soon
meets nodes whose price is final: their distance to the end. In the end every tight arc belongs to a cheapest
repair, and reading them by letter gives the alphabetically first of all cheapest repairs.

Turns are reduced to one letter each before they are grouped by conversation; texts join the result by key.

Defined cases: turns are read by number, null first, equal numbers by role and text; a null role or text is '';
repeated rows are repeated turns; turns with a null conversation are one conversation; other columns are ignored;
an empty table gives empty results.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.common import SPACES, materialized, process_cache

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
CUT_OFF = 3
MUST_GO = "x"
#: Last role written -> roles that may follow, the first of them by an edit as well. '' is the beginning.
FOLLOWING = {"": "us", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
END = None


def _arcs(turns: str, node: tuple[int, str]) -> list[tuple[str, int, tuple[int, str] | None]]:
    """Edits possible at a node, by letter, with their lengths and the nodes they lead to.

    ``turns`` has a letter per turn: the role's initial ('o' for another), a capital if it is cut off, 'x' if it
    must go.
    """
    at, last = node
    needed = FOLLOWING[last][0]
    arcs = []
    if at < len(turns):
        turn = turns[at]
        arcs.append((DELETE, COST[DELETE], (at + 1, last)))
        if turn != MUST_GO:
            extra, role = (CUT_OFF if turn.isupper() else 0), turn.lower()
            if role in FOLLOWING[last]:
                arcs.append((KEEP, COST[KEEP] + extra, (at + 1, role)))
            if role != needed:
                arcs.append((REROLE, COST[REROLE] + extra, (at + 1, needed)))
    elif last in COMPLETE:
        arcs.append(("", 0, END))
    arcs.append((INSERT, COST[INSERT], (at, needed)))
    return sorted(arcs, key=lambda arc: arc[0])


def auction_prices(turns: str) -> dict:
    """Final prices of all nodes: the cost of the cheapest repair from there to the end."""
    prices: dict = {END: 0}
    arcs: dict = {}
    final = {END}
    lowest = 0
    for at in range(len(turns), -1, -1):
        for last in FOLLOWING:
            arcs[at, last] = _arcs(turns, (at, last))
            # No repair from here is cheaper than the cheapest from the next turn on. Starting lower would
            # also end right, but nodes of a turn would outbid each other in small steps.
            prices[at, last] = lowest
        for last in FOLLOWING:
            path = [(at, last)]
            while path[-1] not in final:
                node = path[-1]
                offer, follower = min(((length + prices[end], end) for _, length, end in arcs[node]), key=lambda o: o[0])
                if prices[node] < offer:
                    prices[node] = offer
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(follower)
            final.update(path)
        lowest = min(prices[at, last] for last in FOLLOWING)
    return prices


def cheapest_repair(turns: str) -> tuple[int, str, list[int], list[str]]:
    """Cost and letters of the first cheapest repair, and per turn of the result: which turn it was (-1 for
    an inserted one) and its new role, '' if it keeps its own."""
    prices = auction_prices(turns)
    node, letters, sources, roles = (0, ""), [], [], []
    while True:
        letter, _, end = next(arc for arc in _arcs(turns, node) if arc[1] + prices[arc[2]] == prices[node])
        if end is END:
            return prices[0, ""], "".join(letters), sources, roles
        letters.append(letter)
        if letter != DELETE:
            sources.append(-1 if letter == INSERT else node[0])
            roles.append("" if letter == KEEP else {"u": "user", "a": "assistant"}[end[1]])
        node = end


REPAIR_SCHEMA = T.StructType(
    [
        T.StructField("cost", T.LongType()),
        T.StructField("audit", T.StringType()),
        T.StructField("sources", T.ArrayType(T.IntegerType())),
        T.StructField("roles", T.ArrayType(T.StringType())),
    ]
)
#: Short conversations repeat each other's letters; a worker remembers so many of their repairs.
SHORT, REMEMBERED = 20, 100_000


@F.pandas_udf(REPAIR_SCHEMA)
def _repairs(turns: pd.Series) -> pd.DataFrame:
    known, repairs = process_cache("repairs"), []
    for letters in turns:
        repair = known.get(letters) or cheapest_repair(letters)
        if len(letters) <= SHORT and len(known) < REMEMBERED:
            known[letters] = repair
        repairs.append(repair)
    return pd.DataFrame(repairs, columns=REPAIR_SCHEMA.fieldNames())


def _placed_turns(rows: DataFrame) -> DataFrame:
    """Turns in order with their fault and letter; texts are represented by digests."""
    text = F.col("text")
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    initial = F.left("role", F.lit(1))
    turns = rows.select("conv_id", "turn", "role", F.unhex(F.sha2(text, 256)).alias("digest"), end.alias("end"), initial.alias("initial"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    turns = turns.select("*", (F.row_number().over(in_order) - 1).alias("place"), F.lag("initial").over(in_order).alias("before"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("end") == "", "blank").when(copy, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    turns = turns.withColumn("fault", fault)
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    misplaced = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    return turns.select("conv_id", "turn", "role", "digest", "place", "fault", letter.alias("letter"), misplaced.alias("misplaced"))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the turns of the repaired ones.

    The first table has a row per conversation: gaps in the numbering, counts of blank, duplicate and truncated
    turns (each turn's first fault) and of illegal neighbours, the cost and ``audit`` (edits by initial: Delete,
    Insert, Keep, Rerole). The second has conv_id, place, role and text.
    """
    rows = rows.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    turns = materialized(_placed_turns(rows))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    conversations = turns.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("misplaced").alias("illegal"),
        letters.alias("letters"),
    )
    solved = materialized(conversations.withColumn("repair", _repairs("letters")).select(*[c for c in conversations.columns if c != "letters"], "repair.*"))

    edits = solved.select("conv_id", F.posexplode(F.arrays_zip("sources", "roles")).alias("place", "edit")).select("conv_id", "place", "edit.*")
    inserted = edits.where("sources < 0").select("conv_id", "place", F.col("roles").alias("role"), F.lit("").alias("text"))
    # A turn that stays is the first with its role and text, so these name it.
    stays = edits.where("sources >= 0").withColumnRenamed("place", "new_place").withColumnRenamed("sources", "place")
    key = ["conv_id", "role", "digest"]
    named = _null_safe_join(stays, turns.select(*key, "place"), ["conv_id", "place"])
    texts = rows.withColumn("digest", F.unhex(F.sha2("text", 256))).select(*key, "text").dropDuplicates(key)
    kept = _null_safe_join(named.select(*key, "new_place", "roles"), texts, key)
    role = F.when(F.col("roles") == "", F.col("role")).otherwise(F.col("roles"))
    repaired = kept.select("conv_id", F.col("new_place").alias("place"), role.alias("role"), "text").unionByName(inserted)
    return solved.drop("sources", "roles"), repaired


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null keys match each other."""
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.alias("l").join(right.alias("r"), same).select("l.*", *[f"r.{c}" for c in right.columns if c not in keys])
