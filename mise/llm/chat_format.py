"""Repairs the roles of conversations at least cost and renders them for training.

A legal conversation is an optional system turn, then user and assistant in turn, ending with the
assistant.  Dynamic programming over these states finds the cheapest repair: a turn can keep its role,
join the turn before it, change its role, or have an empty turn put in before it.

Long conversations are split: rows are dealt out in order, by ranges, and each piece of a conversation is first
summed up as the least cost between any two states.  Joining these small tables gives the state at which
each piece starts and ends, after which all pieces are repaired side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.common import materialize, read_table
from mise.session import ship_package

STATES = ("start", "system", "user", "assistant")
LEGAL = {("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
#: Other names of the roles.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
MERGE, RELABEL, INSERT = 2, 3, 4
OPEN, CLOSE = "<|{role}|>\n", "\n<|end|>\n"
NEVER = 1 << 40

#: (state before, state after) -> [(cost without relabelling, action, role of an inserted turn)].
MOVES = {}
for a, b in product(range(4), range(1, 4)):
    moves = [(0, "keep", "")] if (STATES[a], STATES[b]) in LEGAL else []
    moves += [(MERGE, "merge", "")] if a == b else []
    moves += [(INSERT, "insert", r) for r in STATES[2:] if (STATES[a], r) in LEGAL and (r, STATES[b]) in LEGAL]
    if moves:
        MOVES[a, b] = min(moves)


def clean_role(role: str | None) -> str:
    role = (role or "").strip().lower()
    return ALIASES.get(role, role)


def _relabel(role: str, state: int) -> int:
    return 0 if role == STATES[state] else RELABEL if role in STATES[1:] else 1


def _step(costs: list[int], role: str) -> tuple[list[int], list[int]]:
    """Least cost of each state after a turn, and the state before it."""
    after, back = [NEVER] * 4, [0] * 4
    for (a, b), move in MOVES.items():
        cost = costs[a] + move[0] + _relabel(role, b)
        if cost < after[b]:
            after[b], back[b] = cost, a
    return after, back


def end_cost(state: int) -> int:
    """A conversation that ends with a user or system turn gets empty turns up to the assistant's."""
    return {3: 0, 2: INSERT}.get(state, 2 * INSERT)


def cost_table(roles: list[str]) -> list[int]:
    """Least cost from each state to each state, row by row."""
    table = []
    for start in range(4):
        costs = [0 if s == start else NEVER for s in range(4)]
        for role in roles:
            costs, _ = _step(costs, role)
        table += costs
    return table


def repair(roles: list[str], start: int, end: int | None) -> list[tuple[int, int]]:
    """(state before, state after) of each turn of the cheapest repair; ``end``: the state to end in, None for the cheapest."""
    costs, backs = [0 if s == start else NEVER for s in range(4)], []
    for role in roles:
        costs, back = _step(costs, role)
        backs.append(back)
    state = end if end is not None else min(range(1, 4), key=lambda s: costs[s] + end_cost(s))
    path = []
    for back in reversed(backs):
        path.append((back[state], state))
        state = back[state]
    return path[::-1]


def route(tables: list[list[int]]) -> list[tuple[int, int]]:
    """(first state, last state) of each piece of a conversation, from the pieces' cost tables."""
    costs, backs = [0, NEVER, NEVER, NEVER], []
    for table in tables:
        after = [min((costs[a] + table[4 * a + b], a) for a in range(4)) for b in range(4)]
        costs = [min(c, NEVER) for c, _ in after]
        backs.append([a for _, a in after])
    state = min(range(1, 4), key=lambda s: costs[s] + end_cost(s))
    path = []
    for back in reversed(backs):
        path.append((back[state], state))
        state = back[state]
    return path[::-1]


def _by_piece(handle: Callable[[tuple, list[dict]], list[dict]], schema: pa.Schema):
    """Calls ``handle`` for the rows of each (conversation, piece); rows come in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["conv_id"], row["piece"]) != key:
                    found += handle(key, rows) if rows else []
                    key, rows = (row["conv_id"], row["piece"]), []
                rows.append(row)
            yield pa.RecordBatch.from_pylist(found, schema)
        yield pa.RecordBatch.from_pylist(handle(key, rows) if rows else [], schema)

    return run


def _sum_up(key: tuple, rows: list[dict]) -> list[dict]:
    return [{"conv_id": key[0], "piece": key[1], "costs": cost_table([clean_role(r["role"]) for r in rows])}]


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            path = route([p["costs"] for p in row["pieces"]])
            found += [{"conv_id": row["conv_id"], "piece": p["piece"], "first": a, "last": b, "is_last": p is row["pieces"][-1]}
                      for p, (a, b) in zip(row["pieces"], path, strict=True)]
        yield pa.RecordBatch.from_pylist(found, ROUTE)


ROUTE = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("is_last", pa.bool_())])
COSTS = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("costs", pa.list_(pa.int64()))])
RENDERED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role_before", pa.string()),
                      ("role", pa.string()), ("action", pa.string()), ("rendered", pa.string())])


def _render(key: tuple, rows: list[dict]) -> list[dict]:
    path = repair([clean_role(r["role"]) for r in rows], rows[0]["first"], rows[0]["last"])
    found = []
    for i, (row, (a, b)) in enumerate(zip(rows, path, strict=True)):
        _, action, inserted = MOVES[a, b]
        text = (row["text"] or "").replace("<|", "< |")  # a text can't end its own turn
        if action == "merge":
            shown = "\n" + text
        else:
            shown = (CLOSE if a else "") + (OPEN.format(role=inserted) + CLOSE if inserted else "") + OPEN.format(role=STATES[b]) + text
        if row["is_last"] and i == len(rows) - 1:
            missing = {3: (), 2: STATES[3:]}.get(b, STATES[2:])
            shown += CLOSE + "".join(OPEN.format(role=r) + CLOSE for r in missing)
        if action == "keep" and clean_role(row["role"]) != STATES[b]:
            action = "relabel"
        found.append({"conv_id": key[0], "position": row["position"], "turn": row["turn"], "role_before": row["role"],
                      "role": STATES[b], "action": action, "rendered": shown})
    return found


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, position, turn, role_before, role, action and ``rendered``.

    A conversation's ``rendered`` texts, joined in the order of ``position``, are the conversation in training
    format.  Turns are ordered by turn (null first), then role and text; repeated turns are turns like any
    other and are merged.  An unknown or missing role takes the role that fits.  Null text counts as
    empty.  conv_id is a number; turns without one make up one conversation.  Other columns are ignored.
    """
    ship_package(conversations.sparkSession)
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                                 F.col("text").cast("string"))
    order = ["conv_id", "turn", "role", "text"]
    dealt = materialize(turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().cast("long").alias("piece"), F.monotonically_increasing_id().alias("position")), "turns")

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "position")

    pieces = in_order(dealt.select("conv_id", "piece", "position", "role")).mapInArrow(
        _by_piece(_sum_up, COSTS), "conv_id long, piece long, costs array<long>")
    # A conversation has at most as many pieces as there are ranges.
    routes = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "costs"))).alias("pieces")).mapInArrow(
        _routes, "conv_id long, piece long, first int, last int, is_last boolean")
    routes = routes.withColumnsRenamed({"conv_id": "routed", "piece": "routed_piece"})
    joined = dealt.join(routes, F.col("conv_id").eqNullSafe(F.col("routed")) & (F.col("piece") == F.col("routed_piece")))
    return in_order(joined.drop("routed", "routed_piece")).mapInArrow(
        _by_piece(_render, RENDERED), "conv_id long, position long, turn long, role_before string, role string, action string, rendered string")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of the conversations, repaired and rendered."""
    return format_turns(read_table(spark, folder, "conversations"))
