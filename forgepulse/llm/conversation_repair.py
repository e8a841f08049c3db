"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty or takes turns between user and assistant, after
an optional system turn. The edits of a conversation form a lattice: a node is
the number of turns read and the role written last, an edge keeps, re-roles or
deletes a turn or inserts one. Dijkstra's search runs from both ends. When the
two heaps meet, all crossings of the same cost are finished, and of the cheapest
ways the one whose edits spell the least text is taken.

Turns are read in order of ``turn`` (nulls first), then role, then a hash of the
text. Long conversations are searched in pieces, each between all roles that it may
begin and end with, and the pieces are joined afterwards, so that no search
grows with the conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.common import map_batches, staged

PIECE_TURNS = 512
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
SOUND_ENDS = (NOTHING, AFTER_ASSISTANT)
# What may be written after each state, and where it leads. Only a turn that is kept can be the system's.
NEXT = {NOTHING: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
        AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
WHITE_SPACE = " \t\n\v\f\r"

Node = tuple[int, int]
Edge = tuple[Node, int, str]


def _edges(turns: str, last: bool) -> tuple[dict[Node, list[Edge]], dict[Node, list[Edge]]]:
    """Edges ``(node, cost, letter)`` out of and into every node.

    ``turns`` has two letters a turn: its role's initial and ``b`` (must go), ``t``
    (truncated) or ``.``. Inserts before the next piece's first turn belong to that piece.
    """
    count = len(turns) // 2
    out: dict[Node, list[Edge]] = {(i, q): [] for i in range(count + 1) for q in range(4)}
    into: dict[Node, list[Edge]] = {node: [] for node in out}

    def add(start: Node, end: Node, cost: int, letter: str) -> None:
        out[start].append((end, cost, letter))
        into[end].append((start, cost, letter))

    for i in range(count + 1):
        for state, following in NEXT.items():
            written = {role: end for role, end in following.items() if role != "s"}
            if i < count or last:
                for end in written.values():
                    add((i, state), (i, end), INSERT, "I")
            if i == count:
                continue
            initial, fault = turns[2 * i], turns[2 * i + 1]
            add((i, state), (i + 1, state), DELETE, "D")
            if fault != "b":
                extra = TRUNCATED if fault == "t" else 0
                if initial in following:
                    add((i, state), (i + 1, following[initial]), extra, "K")
                for end in written.values():
                    add((i, state), (i + 1, end), REROLE + extra, "R")
    return out, into


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: int, ends: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest way from role state ``start`` to one of ``ends``; the least letters win ties."""
    edges, count = _edges(turns, last), len(turns) // 2
    best: tuple[dict[Node, tuple[int, str]], ...] = ({(0, start): (0, "")}, {(count, q): (0, "") for q in ends})
    done: tuple[set[Node], set[Node]] = (set(), set())
    # Equal costs are taken in reading order, so that a node's letters are final when it leaves the heap.
    heaps: tuple[list, list] = ([(0, 0, (0, start))], [(0, 0, (count, q)) for q in ends])
    found: tuple[int, str] | None = None
    while heaps[0] and heaps[1] and (found is None or heaps[0][0][0] + heaps[1][0][0] <= found[0]):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, _, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        letters = best[side][node][1]
        for other, price, letter in edges[side][node]:
            label = (cost + price, letters + letter if side == 0 else letter + letters)
            if other not in best[side] or label < best[side][other]:
                best[side][other] = label
                heapq.heappush(heaps[side], (label[0], other[0] if side == 0 else count - other[0], other))
                found = _crossing(best, other, found)
        found = _crossing(best, node, found)
    return found


def _crossing(best: tuple[dict[Node, tuple[int, str]], ...], node: Node,
              found: tuple[int, str] | None) -> tuple[int, str] | None:
    if node not in best[0] or node not in best[1]:
        return found
    (cost, before), (rest, after) = best[0][node], best[1][node]
    way = (cost + rest, before + after)
    return way if found is None or way < found else found


def piece_ways(turns: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """``(start, end, cost, letters)``: the cheapest ways through one piece; whole conversations have one."""
    starts = (NOTHING,) if first else range(4)
    ends = [SOUND_ENDS] if last else [(q,) for q in range(4)]
    return [(p, q[0], *way) for p in starts for q in ends if (way := cheapest_edits(turns, p, q, last))]


def join_pieces(pieces: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and letters of the cheapest way through all pieces.

    Every way through a piece that is not the last ends with a turn, so none is
    the beginning of another, and comparing piece by piece compares the whole.
    """
    reached = {NOTHING: (0, "")}
    for ways in pieces:
        following: dict[int, tuple[int, str]] = {}
        for start, end, cost, letters in ways:
            if start in reached:
                label = (reached[start][0] + cost, reached[start][1] + letters)
                following[end] = min(label, following.get(end, label))
        reached = following
    return min(reached.values())


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with nulls as one blank; ``text_key`` stands for the text when turns are put in order."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias(
        "turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("text_key"))


def find_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, fault, place`` of every turn; ``place`` rises in reading order.

    ``fault`` is ``blank`` (nothing but white space), ``duplicate`` (role and text
    were seen earlier in the conversation), ``truncated`` (the text does not end
    with ``.``, ``!`` or ``?``) or null; the first that applies counts.
    """
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    turns = _turns(conversations).select(
        "conv_id", "turn", "role", "text_key",
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("flaw"))
    earlier = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text_key", "again"]
    marked = turns.withColumn("again", F.row_number().over(earlier) > 1)
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    fault = F.when(F.col("again") & ~F.col("flaw").eqNullSafe("blank"), "duplicate").otherwise(F.col("flaw"))
    return staged(ordered.select("conv_id", "turn", "role", fault.alias("fault"),
                                 F.monotonically_increasing_id().alias("place")), "turn-faults")


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the edits that mend it.

    ``gaps`` counts missing numbers between the least and greatest turn, ``illegal``
    neighbouring turns whose roles don't follow each other. ``audit`` has a letter
    per edit: K keeps a turn, R gives it the role that is due, D deletes it, I inserts
    an empty turn. Keeping is free; R and I cost 3, D costs 4, and a truncated turn
    that stays costs 3 more. Blank and duplicate turns must go. Roles count by their
    first letter; an empty role is never right. A null ``conv_id`` is a conversation of its own.
    """
    faults = find_faults(conversations)
    initial = F.when(F.length("role") > 0, F.substring("role", 1, 1)).otherwise("-")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "b").when(F.col("fault") == "truncated", "t").otherwise(".")
    pieces = faults.groupBy("conv_id", F.floor(F.col("place") / PIECE_TURNS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", F.concat(initial, mark).alias("t")))),
                                 lambda t: t["t"]), "").alias("turns"))
    every = Window.partitionBy("conv_id")
    pieces = pieces.select("conv_id", "piece", "turns", (F.col("piece") == F.min("piece").over(every)).alias("first"),
                           (F.col("piece") == F.max("piece").over(every)).alias("last"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [[dict(zip(("start", "end", "cost", "letters"), way, strict=True)) for way in piece_ways(*row)]
                    for row in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(ways, pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())])))],
                ["conv_id", "piece", "turns", "ways"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, illegal = [], []
            for parts in batch.column(1).to_pylist():
                results.append(join_pieces([[tuple(way.values()) for way in part["ways"]] for part in parts]))
                initials = "".join(part["turns"] for part in parts)[::2]
                illegal.append(sum(a + b not in ("su", "ua", "au")
                                   for a, b in zip(initials[:-1], initials[1:], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(illegal, pa.int64()), pa.array([r[0] for r in results], pa.int64()),
                 pa.array([r[1] for r in results], pa.string())], ["conv_id", "illegal", "cost", "audit"])

    way = "array<struct<start: int, end: int, cost: bigint, letters: string>>"
    ways = map_batches(pieces, search, f"conv_id bigint, piece bigint, turns string, ways {way}")
    plans = map_batches(ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "turns", "ways")))),
                        join, "conv_id bigint, illegal bigint, cost bigint, audit string")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    same = counts["conv_id"].eqNullSafe(plans["conv_id"])
    return staged(counts.join(plans, same).select(counts["conv_id"], "gaps", "blank", "duplicate", "truncated",
                                                  "illegal", "cost", "audit"), "repair-plans")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, numbered from 0.

    The turns of a conversation follow each other in one partition, in order. They
    are streamed past its plan, so a long conversation takes no more memory than its ``audit``.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    orders = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                          F.lit("").alias("text"), F.lit("").alias("text_key"), "audit")
    both = orders.unionByName(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text_key")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, number, state = None, "", 0, 0, NOTHING
        for batch in batches:
            out: list[tuple[int | None, int, str, str]] = []

            def write(role: str | None, text: str) -> None:
                nonlocal number, state
                due = "assistant" if state == AFTER_USER else "user"
                role = due if role is None else role
                state = NEXT[state][role[0]]
                out.append((conversation, number, role, text))
                number += 1

            def insert() -> None:
                nonlocal at
                while at < len(audit) and audit[at] == "I":
                    write(None, "")
                    at += 1

            for conv_id, role, text, plan in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 5)), strict=True):
                if plan is not None:
                    conversation, audit, at, number, state = conv_id, plan, 0, 0, NOTHING
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        write(role if letter == "K" else None, text)
                insert()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], kind)
                 for i, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["conv_id", "turn", "role", "text"])

    return map_batches(both, edit, "conv_id bigint, turn bigint, role string, text string")
