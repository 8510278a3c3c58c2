import hashlib
import heapq
import random
import re

import pytest

from starkit.llm.repair import repair_conversations, summarise_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def expected(rows):
    """Brute force for one conversation: edits tried in order of their cost, then of the alphabet."""
    rows = sorted((t is not None, t or 0, r or "", x or "") for t, r, x in rows)
    faults = []
    for i, (_, _, role, text) in enumerate(rows):
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        seen = any((role, text) == other[2:] for other in rows[:i])
        faults.append("b" if not end else "d" if seen else "" if end in ".!?" else "t")
    waiting, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, result = heapq.heappop(waiting)
        roles = "".join(role[:1] or "-" for role, _ in result)
        if at == len(rows) and SOUND.fullmatch(roles):
            break
        # Only what the result ends with matters for the rest, so later ways to the same place are no better.
        if (place := (at, roles[-1:])) in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add(place)
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, edits + "I", at, (*result, (role, ""))))
        if at < len(rows):
            _, _, own, text = rows[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, result))
            if faults[at] not in ("b", "d"):
                more = cost + (faults[at] == "t")
                heapq.heappush(waiting, (more, edits + "K", at + 1, (*result, (own, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(waiting, (more + 2, edits + "R", at + 1, (*result, (role, text))))
    numbers = {t for known, t, _, _ in rows if known}
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    said = "\n".join(f"{role}:{text}" for role, text in result)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"),
            faults.count("t"), illegal, cost, edits, hashlib.sha256(said.encode()).hexdigest())


def damaged(pick, turns):
    """A made-up conversation with all kinds of faults."""
    rows = []
    for turn in range(turns):
        role = pick.choice(["user", "assistant", "assistant", "system", "tool", None]) if pick.random() < 0.3 else ("user", "assistant")[turn % 2]
        text = pick.choice([None, "", " \n", "No end", "Yes."]) if pick.random() < 0.3 else f"Turn {pick.randrange(3 * turns)}."
        if pick.random() > 0.1:
            rows += [(None if pick.random() < 0.05 else turn, role, text)] * pick.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("block_turns", [1, 3, 1000])
def test_equals_brute_force(spark, block_turns):
    pick = random.Random(7)
    talks = {conv: damaged(pick, pick.randrange(1, 9)) for conv in range(150)} | {None: damaged(pick, 8), 500: damaged(pick, 150)}
    rows = [(conv, *row) for conv, talk in talks.items() for row in talk]
    pick.shuffle(rows)
    found = summarise_repairs(repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), block_turns=block_turns)).collect()
    assert {tuple(r)[0]: tuple(r)[1:] for r in found} == {conv: expected(talk) for conv, talk in talks.items() if talk}


def test_result_holds_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Are you there?"), (1, 4, "assistant", " ")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS block", "2 AS COST")
    (row,) = repair_conversations(turns).collect()
    assert (row.edits, row.cost, row.faults) == ("KKRD", 5, "...b")
    assert [tuple(t) for t in row.repaired] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Are you there?")]
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0
