"""Repairs the order of speakers in chat conversations with the cheapest edits.

A conversation is well formed if its roles are ``user`` and ``assistant`` in turn,
after at most one ``system`` row. Rows can be kept, given another role or deleted,
and empty rows inserted. Each row is a symbol of its role and fault. Equal symbols
in a row are one run, over which the costs of all states are carried by binary
powers of the symbol's min-plus matrix; the choices are then unrolled from the
start, also by powers of two.

Rows are sorted once over all tasks. Pieces of at most ``PIECE_ROWS`` rows are
collapsed to one character a row before a conversation's pieces meet, so that its
task holds about as much as the audit that it returns, and never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.tables import saved

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
PIECE_ROWS = 1 << 16
#: Rows that are unrolled, and remembered, at once: two to this power.
UNROLLED = 8

# States: nothing yet, after system, after user (an assistant must follow), after assistant.
_FINAL = (0, 2 * INSERT, INSERT, 0)
_NEXT = (2, 2, 3, 2)  # after an inserted or changed row, which always has the role that must follow
_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None,) * 4}
_INITIALS, _FAULTS = "suao", "-bdt"  # none, blank, duplicate, truncated
#: One letter for each role and fault.
SYMBOLS = {chr(97 + 4 * i + j): (role, fault) for i, role in enumerate(_INITIALS) for j, fault in enumerate(_FAULTS)}
_ROLES = str.maketrans({k: role for k, (role, _) in SYMBOLS.items()})
_FAULT = str.maketrans({k: fault for k, (_, fault) in SYMBOLS.items()})
#: Steps on a row, and the letters that an audit has for them.
_AUDIT = str.maketrans({"u": "I", "a": "I", "k": "K", "U": "R", "A": "R", "d": "D"})

Costs = tuple[int, ...]


def _choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a row: step, cost and next state."""
    role, fault = SYMBOLS[symbol]
    if fault in "bd":
        return [("d", DELETE, state)]
    more, kept = TRUNCATED * (fault == "t"), _KEPT[role][state]
    changed = ("A" if state == 2 else "U", REROLE + more, _NEXT[state])
    return [("d", DELETE, state), *([("k", more, kept)] if kept is not None else []), changed]


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least costs from each state to each state over ``2**k`` rows with this symbol."""
    far = 1 << 60
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[q][m] + half[m][p] for m in range(4)) for p in range(4)) for q in range(4))
    rows = [[min([c for _, c, to in _choices(symbol, q) if to == p], default=far) for p in range(4)] for q in range(4)]
    for _ in range(2):  # two inserted rows lead to every state that any number leads to
        rows = [[min(rows[q][p], INSERT + rows[_NEXT[q]][p]) for p in range(4)] for q in range(4)]
    return tuple(map(tuple, rows))


@lru_cache(maxsize=1 << 14)
def _earlier(symbol: str, k: int, costs: Costs) -> tuple[Costs, int]:
    """Costs before ``2**k`` equal rows, from those after them: relative to the least, and the least."""
    found = [min(a + b for a, b in zip(row, costs)) for row in _power(symbol, k)]
    least = min(found)
    return tuple(x - least for x in found), least


def _before(symbol: str, n: int, costs: Costs) -> tuple[Costs, int]:
    total = 0
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs, least = _earlier(symbol, k, costs)
            total += least
    return costs, total


@lru_cache(maxsize=1 << 14)
def _unrolled(symbol: str, k: int, state: int, costs: Costs) -> tuple[str, int]:
    """The steps on ``2**k`` equal rows from ``state``, if ``costs`` follow them, and the state after them."""
    if k:
        first, state = _unrolled(symbol, k - 1, state, _earlier(symbol, k - 1, costs)[0])
        second, state = _unrolled(symbol, k - 1, state, costs)
        return first + second, state
    least, steps = [min(a + b for a, b in zip(row, costs)) for row in _power(symbol, 0)], ""
    while True:  # of equally cheap steps the one whose letter comes first: delete, insert, keep, another role
        ways = {step: to for step, cost, to in _choices(symbol, state) if cost + costs[to] == least[state]}
        if "d" in ways:
            return steps + "d", state
        if INSERT + least[_NEXT[state]] == least[state]:
            steps, state = steps + ("a" if state == 2 else "u"), _NEXT[state]
            continue
        step = min(ways, key=lambda s: s.translate(_AUDIT))
        return steps + step, ways[step]


def plan_repair(pieces: list[str]) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the steps on the rows of each of its pieces.

    A row's steps are inserted rows (``u``, ``a``), then one of ``k`` (kept), ``d``
    (deleted), ``U`` and ``A`` (another role). Rows inserted at the end follow the last row's steps.
    """
    after, total = [_FINAL], 0
    for piece in reversed(pieces):
        costs = after[-1]
        for symbol, run in groupby(reversed(piece)):
            costs, least = _before(symbol, sum(1 for _ in run), costs)
            total += least
        after.append(costs)
    after.reverse()
    state, steps = 0, []
    cost = total + after[0][0]
    for piece, costs in zip(pieces, after[1:]):
        runs = []
        for symbol, run in groupby(reversed(piece)):
            n = sum(1 for _ in run)
            runs.append((symbol, n, costs))
            costs, _ = _before(symbol, n, costs)
        parts = []
        for symbol, n, costs in reversed(runs):
            while n:
                k = min(UNROLLED, n.bit_length() - 1)
                n -= 1 << k
                part, state = _unrolled(symbol, k, state, _before(symbol, n, costs)[0])
                parts.append(part)
        steps.append("".join(parts))
    if steps:
        steps[-1] += ("", "ua", "a", "")[state]
    return cost, steps


def audit(steps: list[str]) -> str:
    """Initials of the edits: Keep, Rerole, Delete, Insert."""
    return "".join(steps).translate(_AUDIT)


def _ordered(rows: DataFrame) -> DataFrame:
    """The rows with their place among all conversations, the first letter of the role and how the text ends."""
    bare = F.rtrim(F.col("text"), F.lit(SPACE))
    marked = rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"content": F.xxhash64("role", "text"), "end": F.right(bare, F.lit(1))})
    keys = ["conv_id", "turn", "role", "content"]
    placed = marked.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    return saved(placed, "turns")


def _symbols(ordered: DataFrame) -> DataFrame:
    """conv_id, place, turn and symbol of every row."""
    first = ordered.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("end") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("end").isin(*".!?"), 3).otherwise(0)
    )
    role = F.instr(F.lit(_INITIALS[:3]), F.left(F.col("role"), F.lit(1)))
    number = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    return ordered.drop("text").join(first, "place", "left").select("conv_id", "place", "turn", F.char(97 + 4 * number + fault).alias("symbol"))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for conv_id, pieces in zip(*(batch[c].to_pylist() for c in ("conv_id", "pieces"))):
            symbols = [p["symbols"] for p in pieces]
            cost, steps = plan_repair(symbols)
            whole = "".join(symbols)
            roles, faults = whole.translate(_ROLES), whole.translate(_FAULT)
            turns = [p for p in pieces if p["turns"]]
            met = sum(a["last_turn"] == b["first_turn"] for a, b in zip(turns, turns[1:]))
            found.append({
                "conv_id": conv_id, "gaps": turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 - sum(p["turns"] for p in turns) + met if turns else 0,
                "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                "illegal": len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au"))), "cost": cost, "audit": audit(steps),
                "steps": [{"place": p["place"], "steps": s} for p, s in zip(pieces, steps)],
            })
        if found:
            kinds = [("conv_id", batch["conv_id"].type), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())]
            kinds.append(("steps", pa.list_(pa.struct([("place", pa.int64()), ("steps", pa.string())]))))
            yield pa.RecordBatch.from_pylist(found, pa.schema(kinds))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs ``rows`` (conv_id, turn, role, text) of conversations; returns an audit and the repaired rows.

    The audit has a row per conversation: conv_id; gaps (missing turn numbers);
    the rows that are blank, repeat an earlier role and text, or else end without
    ``.``, ``!`` or ``?``; illegal (neighbours whose roles can't follow each other);
    cost; and audit, an initial per edit (Keep, Rerole, Delete, Insert), of equally
    cheap ones the first in ASCII order. The repaired rows have conv_id, place and
    part (their order), role and text.

    Rows are taken by turn, nulls first, and those of one turn by role, in a fixed
    order. Null roles and texts are empty; rows without a conv_id are one
    conversation. Only the first letter of a role counts (s, u, a); any other role
    must change or go. Other columns are left out; an empty table gives two empty ones.
    """
    ordered = _ordered(rows)
    pieces = _symbols(ordered).groupBy("conv_id", F.shiftright("place", 16).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("rows"),
        F.size(F.collect_set("turn")).cast("long").alias("turns"), F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
    )
    piece = F.struct(F.col("rows")[0]["place"].alias("place"), F.array_join("rows.symbol", "").alias("symbols"), "turns", "first_turn", "last_turn")
    whole = pieces.select("conv_id", piece.alias("piece")).groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, steps array<struct<place: long, steps: string>>"
    plans = saved(whole.mapInArrow(_plan, schema), "repairs")
    steps = plans.select(F.explode("steps").alias("piece")).select(
        F.col("piece.place").alias("begin"), F.posexplode(F.regexp_extract_all("piece.steps", F.lit("([ua]*[kdUA](?:[ua]+$)?)"), F.lit(1))).alias("row", "steps")
    )
    changed = steps.where("steps <> 'k'").select((F.col("begin") + F.col("row")).alias("place"), "steps")
    each = ordered.join(changed, "place", "left").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split(F.coalesce("steps", F.lit("k")), "")).alias("part", "step")
    )
    role = F.when(F.lower("step") == "u", "user").when(F.lower("step") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("step").isin("u", "a"), "").otherwise(F.col("text"))
    return plans.drop("steps"), each.where("step not in ('d', '')").select("conv_id", "place", "part", role.alias("role"), text.alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's ``role:text`` rows, joined by line breaks.

    A digest depends on the order of all its bytes, so that one task reads a
    conversation; it holds only a batch at a time.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        last, digest, known = None, None, []
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv_id != last:
                    if digest is not None:
                        known.append((last, digest.hexdigest()))
                    last, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if known:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*known), (batch["conv_id"].type, pa.string()))], ["conv_id", "sha256"])
                known = []
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch["conv_id"].type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")
    return order.mapInArrow(hashed, f"conv_id {kind}, sha256 string")
