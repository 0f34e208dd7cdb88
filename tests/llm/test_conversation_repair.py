"""Repairs of conversations against every possible sequence of edits. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from eventyard.llm.conversation_repair import SYMBOLS, audit, digests, plan_repair, repair

FORM = re.compile(r"(s?(ua)+)?")


def cheapest(symbols: str) -> tuple[int, str]:
    """Tries all edits, row by row, and keeps the least cost and then the first letters."""

    @lru_cache(maxsize=None)
    def ways(i: int, before: str) -> tuple[int, str]:
        # Any allowed beginning behaves like its last two roles.
        found = [(0, "")] if i == len(symbols) and FORM.fullmatch(before) else []
        if len(before) < 2 * len(symbols) + 4:
            for role in "ua":
                if allowed(before + role):
                    cost, rest = ways(i, before + role)
                    found.append((3 + cost, "I" + rest))
        if i < len(symbols):
            role, fault = SYMBOLS[symbols[i]]
            cost, rest = ways(i + 1, before)
            found.append((4 + cost, "D" + rest))
            if fault not in "bd":
                for new, letter, price in ((role, "K", 0), ("u", "R", 3), ("a", "R", 3)):
                    if allowed(before + new):
                        cost, rest = ways(i + 1, before + new)
                        found.append((price + 3 * (fault == "t") + cost, letter + rest))
        return min(found, default=(10**6, ""))

    def allowed(roles: str) -> bool:
        return re.fullmatch(r"s?(ua)*u?", roles) is not None

    return ways(0, "")


def test_plans_equal_the_cheapest_of_all_edits():
    rng = random.Random(3)
    for n in range(6):
        for _ in range(60):
            symbols = "".join(rng.choice(sorted(SYMBOLS)) for _ in range(n))
            cost, steps = plan_repair([symbols] if symbols else [])
            if symbols:
                assert (cost, audit(steps)) == cheapest(symbols), symbols


def test_long_runs_and_pieces_do_not_change_the_plan():
    rng = random.Random(4)
    for _ in range(40):
        symbols = "".join(rng.choice("aeimhd") * rng.choice((1, 2, 3, 700)) for _ in range(6))
        cost, steps = plan_repair([symbols])
        cut = rng.randrange(1, len(symbols))
        apart = plan_repair([symbols[:cut], symbols[cut:]])
        assert (apart[0], "".join(apart[1])) == (cost, steps[0])
        single = [plan_repair(list(symbols))]
        assert (single[0][0], "".join(single[0][1])) == (cost, steps[0])


def made(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, place string")


def test_repaired_rows_and_digests(spark):
    audits, repaired = repair(made(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."), (1, 2, "assistant", "Good day."),
        (1, 5, "user", "Bye."),
        (2, None, None, None), (2, 3, "tool", "  "),
        (3, 1, "assistant", "I begin."), (3, 2, "user", "And I end"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody."),
    ]))
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 7, "KKKDKI"), 2: (0, 2, 0, 0, 1, 8, "DD"),
        3: (0, 0, 0, 1, 0, 7, "IKD"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts = {
        1: "system:Be kind.\nuser:Hello?\nassistant:Good day.\nuser:Bye.\nassistant:",
        3: "user:\nassistant:I begin.", None: "user:Who?\nassistant:Nobody.",
    }
    assert {r.conv_id: r.sha256 for r in digests(repaired).collect()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}


def test_empty_table(spark):
    audits, repaired = repair(made(spark, []))
    assert audits.count() == repaired.count() == digests(repaired).count() == 0
