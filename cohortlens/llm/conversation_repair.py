"""Cheapest repair of conversations with lost, repeated, empty, cut or mislabelled turns.

A sound conversation is empty, or has pairs of a user's and an assistant's turn after
at most one system turn. Turns can be kept, given the role that is due there,
deleted, or inserted empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice
from math import inf
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.llm.tables import column, stored

#: What comes before the next turn: nothing, the system's, the user's or the assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_SOUND_ENDS = (EMPTY, ASSISTANT)
_FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns of one conversation whose edits are searched together.
BLOCK_TURNS = 256
_ROWS_AT_ONCE = 1000
_WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE = "b", "d"


def due(state: int) -> str:
    """The role that an inserted or renamed turn gets."""
    return "assistant" if state == USER else "user"


def _edits_of(code: str) -> list[tuple[str, int, int, int]]:
    """(edit, cost, state before, state after) for a turn.

    The code is BLANK, DUPLICATE, or the initial of the role ("x" for others), in
    upper case if the text is cut off.
    """
    edits = [("D", DELETE, state, state) for state in range(4)]
    if code not in (BLANK, DUPLICATE):
        more = CUT_OFF if code.isupper() else 0
        edits += [("K", more, a, b) for (a, role), b in _FOLLOWS.items() if role == code.lower()]
        edits += [("R", REROLE + more, a, _FOLLOWS[a, due(a)[0]]) for a in range(4)]
    return edits


_EDITS = {code: _edits_of(code) for code in "bdsuaxSUAX"}
_INSERTS = [("I", INSERT, a, _FOLLOWS[a, due(a)[0]]) for a in range(4)]


@lru_cache(1 << 14)
def cheapest_edits(codes: str, start: int = EMPTY, ends: tuple[int, ...] = _SOUND_ENDS) -> tuple[int, str] | None:
    """(cost, edits) that lead from ``start`` to one of ``ends`` over turns given by their codes.

    Of equally cheap edits the first in ASCII order win. Two searches, from the
    first turn on and from the last turn back, each settle the cheapest place
    next. They stop when no cheaper or equally cheap way can be left that neither
    has crossed. Places of equal cost are settled in the order of the turns, so
    that each has its least edits when it is settled.
    """
    n, best = len(codes), (inf, "")
    settled: tuple[dict, dict] = ({}, {})
    heaps = [[(0, 0, "", start)], [(0, 0, "", end) for end in ends]]
    while heaps[0] or heaps[1]:
        near = [heap[0][0] if heap else inf for heap in heaps]
        if sum(near) > best[0]:
            break
        back = near[1] <= near[0]
        cost, moved, edits, state = heappop(heaps[back])
        at = n - moved if back else moved
        if (at, state) in settled[back]:
            continue
        settled[back][at, state] = cost, edits
        turn = at - 1 if back else at
        steps = [(*s, 0) for s in _INSERTS] + ([(*s, 1) for s in _EDITS[codes[turn]]] if 0 <= turn < n else [])
        reached = [(cost, moved, edits, state)]
        for edit, more, before, after, step in steps:
            if state == (after if back else before):
                reached.append((cost + more, moved + step, edit + edits if back else edits + edit, before if back else after))
        for total, moved, edits, state in reached:
            place = n - moved if back else moved, state
            if place in settled[not back]:
                rest, others = settled[not back][place]
                best = min(best, (total + rest, edits + others if not back else others + edits))
            if place not in settled[back]:
                heappush(heaps[back], (total, moved, edits, state))
    return best if best[0] < inf else None


_BLOCK = ("part int, block bigint, codes string, turns array<bigint>, roles array<string>, texts array<string>, "
          "ways array<struct<before:int,after:int,cost:bigint,edits:string>>")
_CHOICE = ("part int, block bigint, before int, edits string, cost bigint, blank bigint, duplicate bigint, "
           "truncated bigint, illegal bigint, gaps bigint")
_TURN = "part int, block bigint, place int, edit string, role string, text_key string"


def _mapped(df: DataFrame, rows_of: Callable[[Iterator[dict[str, Any]]], Iterator[dict[str, Any]]], fields: str) -> DataFrame:
    """The rows that ``rows_of`` makes of the rows of each partition, with their conversation and ``fields``."""
    schema = T.StructType([df.schema["conversation"], *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows_of(row for batch in batches for row in batch.to_pylist())
        while some := list(islice(made, _ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return df.mapInArrow(run, schema)


def _conversation(row: dict[str, Any]) -> Any:
    return row["conversation"]


def _blocks(rows: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """One row for each run of up to BLOCK_TURNS turns of a conversation, with its cheapest edits.

    A conversation may go on in other blocks or partitions. Only one that surely
    does not is searched as a whole; for others every state before and after counts.
    """
    part = TaskContext.get().partitionId()

    def row(number: int, turns: list[dict[str, Any]], whole: bool) -> dict[str, Any]:
        codes = "".join(t["code"] for t in turns)
        ends = [(EMPTY, None, _SOUND_ENDS)] if whole else [(a, b, (b,)) for a in range(4) for b in range(4)]
        found = [(a, b, cheapest_edits(codes, a, allowed)) for a, b, allowed in ends]
        return {"conversation": _conversation(turns[0]), "part": part, "block": number, "codes": codes,
                **{f"{name}s": [t[name] for t in turns] for name in ("turn", "role", "text")},
                "ways": [{"before": a, "after": b, "cost": way[0], "edits": way[1]} for a, b, way in found if way]}

    at_edge = object()
    number, previous, held = 0, at_edge, None
    for conversation, turns in groupby(rows, key=_conversation):
        while run := list(islice(turns, BLOCK_TURNS)):
            if held:
                current = _conversation(held[0])
                yield row(number, held, previous is not at_edge and previous != current and current != conversation)
                number, previous = number + 1, current
            held = run
    if held:
        yield row(number, held, False)


def _steps(trail: tuple | None) -> list[tuple[int, int, str]]:
    """(state before, cost, edits) of each block on the way here."""
    steps = []
    while trail:
        trail, *step = trail
        steps.append(tuple(step))
    return steps[::-1]


def _least(ways: list[tuple[int, tuple]]) -> tuple[int, tuple]:
    """The cheapest (cost, trail); of equally cheap ones that with the least edits."""
    cost = min(c for c, _ in ways)
    equal = [way for way in ways if way[0] == cost]
    return equal[0] if len(equal) == 1 else min(equal, key=lambda way: "".join(e for _, _, e in _steps(way[1])))


def _choices(rows: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """The edits of every block that together are the cheapest of their conversation, and the faults found."""
    for conversation, blocks in groupby(rows, key=_conversation):
        reached: dict[int | None, tuple[int, tuple | None]] = {EMPTY: (0, None)}
        seen, initial, turn = [], None, None
        for block in blocks:
            onward: dict[int | None, list] = {}
            for way in block["ways"]:
                if way["before"] in reached:
                    cost, trail = reached[way["before"]]
                    step = (trail, way["before"], way["cost"], way["edits"])
                    onward.setdefault(way["after"], []).append((cost + way["cost"], step))
            reached = {after: _least(ways) for after, ways in onward.items()}
            codes, illegal, gaps = block["codes"], 0, 0
            for role, at in zip(block["roles"], block["turns"]):
                now = (role or " ")[0]
                illegal += initial is not None and initial + now not in ("su", "ua", "au")
                if at is not None:
                    gaps += at - turn - 1 if turn not in (None, at) else 0
                    turn = at
                initial = now
            seen.append({"part": block["part"], "block": block["block"], "blank": codes.count(BLANK),
                         "duplicate": codes.count(DUPLICATE), "truncated": sum(map(str.isupper, codes)),
                         "illegal": illegal, "gaps": gaps})
        _, trail = _least([reached[end] for end in (*_SOUND_ENDS, None) if end in reached])
        for block, (before, cost, edits) in zip(seen, _steps(trail)):
            yield {"conversation": conversation, **block, "before": before, "cost": cost, "edits": edits}


def _turns_left(rows: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """The turns of each block after its edits."""
    for row in rows:
        state, turns = row["before"], zip(row["roles"], row["texts"])
        for place, edit in enumerate(row["edits"]):
            role, text = (None, None) if edit == "I" else next(turns)
            if edit != "D":
                role = role if edit == "K" else due(state)
                state = _FOLLOWS[state, role[0]]
                yield {"conversation": row["conversation"], "part": row["part"], "block": row["block"], "place": place,
                       "edit": edit, "role": role, "text_key": text}


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns with one key for all of a conversation that have the same role and text."""
    rows = turns.select(F.col("conv_id").alias("conversation"), "turn", "role", "text")
    return rows.withColumn("text_key", F.sha2(F.to_json(F.struct("conversation", "role", "text")), 256))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of ``turns`` (conv_id, turn, role, text), in blocks of its turns.

    The edits of a block are one letter for each: K keeps a turn (costs 0), R gives it
    the role that is due (3), D deletes it (4), I inserts an empty one (3). A turn
    without text, or with the role and text of an earlier one, must be deleted; one
    that does not end in ``.``, ``!`` or ``?`` adds 3 unless it is deleted. Of equally
    cheap edits the first in ASCII order win. Turns are taken in ascending order,
    null first; turns of one number by role and then by the checksum of the text.
    Null texts count as empty; roles count by their first letter. Conversations may
    have any length: their turns are dealt to several tasks.

    Also counts what each block had: ``blank``, ``duplicate`` and ``truncated`` turns,
    each turn once, ``illegal`` changes of role and ``gaps`` in the turn numbers.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(_WHITE_SPACE))
    earlier = Window.partitionBy("text_key").orderBy("turn")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit("x"))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    coded = (_keyed(turns).select("conversation", "turn", "role", "text_key", (text == "").alias("is_blank"),
                                  F.right(text, F.lit(1)).isin(".", "!", "?").alias("ends"))
             .withColumn("copy", F.row_number().over(earlier))
             .select("conversation", F.col("turn").cast("bigint").alias("turn"), "role", F.col("text_key").alias("text"), "copy",
                     F.when(F.col("is_blank"), BLANK).when(F.col("copy") > 1, DUPLICATE)
                     .when(F.col("ends"), initial).otherwise(F.upper(initial)).alias("code")))
    order = ["conversation", "turn", "role", "text", "copy"]
    blocks = stored(_mapped(coded.repartitionByRange(*order).sortWithinPartitions(*order), _blocks, _BLOCK),
                    "conversation-blocks")
    place = ["conversation", "part", "block"]
    chosen = _mapped(blocks.drop("texts").repartition("conversation").sortWithinPartitions(*place), _choices, _CHOICE)
    return stored(blocks.select("part", "block", "roles", "texts").join(chosen, ["part", "block"]), "conversation-repairs")


def repair_summary(repairs: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost of the repair and all edits as ``audit``."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    edits = F.array_sort(F.collect_list(F.struct("part", "block", "edits")))
    return (repairs.groupBy(F.col("conversation").alias("conv_id"))
            .agg(*(F.sum(c).alias(c) for c in counts), F.array_join(edits["edits"], "").alias("audit")))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, role, text, edit, and their order by part, block and place.

    ``repairs`` come from ``find_repairs(turns)``. Inserted turns have an empty text.
    """
    left = _mapped(repairs.select("conversation", "part", "block", "before", "edits", "roles", "texts"), _turns_left, _TURN)
    texts = _keyed(turns).select("text_key", "text").dropDuplicates(["text_key"])
    kept = left.where("edit <> 'I'").join(texts, "text_key").drop("text_key")
    added = left.where("edit = 'I'").drop("text_key").withColumn("text", F.lit(""))
    return kept.unionByName(added).withColumnRenamed("conversation", "conv_id")
