"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A conversation should be `system? (user assistant)+` or empty.  Turns are kept, deleted or given
another role and empty ones inserted, at the least cost.  Costs follow from a recursion over the turns
that carries four numbers: what the rest costs after a start, a system, a user and an assistant turn.

Conversations are stored in blocks of bounded size, so a very long one is worked on by many tasks:

* every block computes its costs from its end backwards, at first from a guess of the costs there;
* then each takes the costs that the next block begins with and repairs its own from the end on, but
  only until old and new costs differ by a constant, since from there on they choose alike;
* this repeats until no block has a wrong guess, mostly after one or two passes;
* the cheapest edits are traced forwards, and the states in which blocks begin are settled likewise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkit.llm.tables import id_order, slices, written

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
_SPACE = " \t\n\r\x0b\x0c"

# States: nothing yet, after a system, a user and an assistant turn.
_KEPT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_NEXT = (2, 2, 3, 2)
_ROLE = ("user", "user", "assistant", "user")
_START, _GUESS = 0, 3
AT_END = (0, 4, 2, 0)

_TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


# --- One block ----------------------------------------------------------------------


def fault_of(text: str) -> str:
    """b for a blank text, t for one that doesn't end a sentence, else a full stop."""
    end = text.rstrip(_SPACE)[-1:]
    return "b" if not end else "." if end in ".!?" else "t"


@lru_cache(maxsize=1 << 16)
def costs_before(after: tuple[int, ...], initial: str, fault: str) -> tuple[int, ...]:
    """The least costs from each state before a turn, given those after it."""
    costs = [DELETE + cost for cost in after]
    if fault not in "bd":
        more = CUT_OFF * (fault == "t")
        for state in range(4):
            costs[state] = min(costs[state], REROLE + more + after[_NEXT[state]])
            if initial in _KEPT[state]:
                costs[state] = min(costs[state], KEEP + more + after[_KEPT[state][initial]])
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(cost - least for cost in costs)


def first_costs(initials: list[str], faults: str, end: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before the first turn, less their minimum."""
    for turn in zip(reversed(initials), reversed(faults)):
        end = _level(costs_before(end, *turn))
    return end


def corrected_costs(initials: list[str], faults: str, old_end: tuple[int, ...], old_first: tuple[int, ...],
                    end: tuple[int, ...]) -> tuple[int, ...]:
    """first_costs from another end, computed only until it differs from the old pass by a constant."""
    for turn in zip(reversed(initials), reversed(faults)):
        if end == old_end:
            return old_first
        old_end, end = _level(costs_before(old_end, *turn)), _level(costs_before(end, *turn))
    return end


def cheapest_edits(initials: list[str], faults: str, end: tuple[int, ...], state: int,
                   last: bool) -> tuple[str, int, int, list[int]]:
    """(edits, cost, state after them, states in which a role was set) of the alphabetically first cheapest repair.

    D deletes, I inserts, K keeps and R gives another role.  Turns are inserted after the block only if it is the last.
    """
    before, after = [end], [end]  # costs around each turn, those after it less their minimum
    for turn in zip(reversed(initials), reversed(faults)):
        before.append(costs_before(after[-1], *turn))
        after.append(_level(before[-1]))
    before.reverse()
    after.reverse()
    edits, cost, states, at = [], 0, [], 0
    while at < len(initials) or last and before[at][state]:
        here = before[at][state]
        if at < len(initials) and DELETE + after[at + 1][state] == here:
            edit, more = "D", DELETE
        elif INSERT + before[at][_NEXT[state]] == here:
            edit, more = "I", INSERT
        else:
            more = CUT_OFF * (faults[at] == "t")
            kept = _KEPT[state].get(initials[at])
            edit = "K" if kept is not None and KEEP + more + after[at + 1][kept] == here else "R"
            more += KEEP if edit == "K" else REROLE
        if edit in "IR":
            states.append(state)
        if edit != "D":
            state = kept if edit == "K" else _NEXT[state]
        at += edit != "I"
        edits.append(edit)
        cost += more
    return "".join(edits), cost, state, states


def _repaired(turns: list[dict], edits: str, states: list[int]) -> list[dict]:
    """The turns after the edits."""
    given, old, out = iter(states), iter(turns), []
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(old)
        if edit != "D":
            out.append({"role": turn["role"] if edit == "K" else _ROLE[next(given)], "text": turn["text"]})
    return out


# --- Blocks of conversations --------------------------------------------------------


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _blocks(turns: DataFrame, block_turns: int, block_bytes: int) -> DataFrame:
    """Conversations in order, as rows of at most block_turns turns.

    number counts, within a partition, the blocks whose conversation may have others; it is null for whole ones.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counted, before, held = TaskContext.get().partitionId(), 0, None, None

        def rows(found: pa.RecordBatch, cuts: list[int], follows: int | None) -> pa.RecordBatch:
            nonlocal counted, before
            convs = found.column(0).to_numpy()[cuts[:-1]].tolist()
            numbers = []
            for i, conv in enumerate(convs):
                after = convs[i + 1] if i + 1 < len(convs) else follows
                whole = before is not None and conv != before and after is not None and conv != after
                numbers.append(None if whole else counted)
                counted += not whole
                before = conv
            listed = pa.StructArray.from_arrays([c.slice(0, cuts[-1]) for c in found.columns[1:]], fields=list(_TURN))
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(convs), pa.int32()), pa.array(numbers, pa.int64()), pa.array(convs, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), listed)], ["part", "number", "conv", "turns"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = _joined([held, batch])
            convs = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, convs[1:] != convs[:-1]))
            run = np.repeat(starts, np.diff(np.append(starts, len(convs))))
            sizes = np.cumsum(pc.binary_length(batch.column(3)).to_numpy())
            pieces = np.stack((run, (np.arange(len(convs)) - run) // block_turns, (sizes - sizes[run]) // block_bytes))
            cuts = [0, *(np.flatnonzero((pieces[:, 1:] != pieces[:, :-1]).any(axis=0)) + 1).tolist()]
            if len(cuts) > 1:
                yield rows(batch, cuts, int(convs[cuts[-1]]))
            held = batch.slice(cuts[-1])
        if held is not None:
            yield rows(held, [0, held.num_rows], None)

    ordered = turns.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
    return ordered.mapInArrow(pack, "part int, number long, conv long, turns array<struct<turn:long,role:string,text:string>>")


def _numbered(blocks: DataFrame) -> DataFrame:
    """The blocks that may have neighbours, with their place among all of these."""
    counts = sorted(blocks.groupBy("part").agg(F.max("number")).collect())  # one row for each partition
    offsets, total = [], 0
    for part, last in counts:
        offsets.append((part, total))
        total += last + 1
    places = blocks.sparkSession.createDataFrame(offsets, "part int, offset long")
    return blocks.where("number IS NOT NULL").join(F.broadcast(places), "part").withColumn("place", F.col("offset") + F.col("number"))


def _repeats(numbered: DataFrame) -> DataFrame:
    """(place, repeats): positions of turns whose role and text stand earlier in the same conversation."""
    turns = numbered.select("conv", "place", F.posexplode("turns").alias("at", "t")).select(
        "conv", F.struct("place", "at").alias("spot"), F.md5(F.to_json(F.struct("t.role", "t.text"))).alias("said"))
    first = turns.groupBy("conv", "said").agg(F.min("spot").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (turns.join(first, ["conv", "said"]).where("spot > first")
            .groupBy(F.col("spot.place").alias("place")).agg(F.collect_set("spot.at").alias("repeats")))


def _rows(df: DataFrame, schema: str, each: Callable[[dict], tuple]) -> DataFrame:
    """One row of the given schema for each row of df."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16 << 20):
            out = [dict(zip(fields.names, each(row), strict=True)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(out, fields)

    return df.mapInArrow(work, schema)


def _marks(turns: list[dict], repeats: list[int] | None) -> tuple[list[str], str]:
    """Initials of the roles, and each turn's first fault: b(lank), d(uplicate), t (cut off) or a full stop."""
    initials = [turn["role"][:1] for turn in turns]
    if repeats is None:
        seen: set[tuple[str, str]] = set()
        repeats = [i for i, t in enumerate(turns) if (t["role"], t["text"]) in seen or seen.add((t["role"], t["text"]))]
    again = set(repeats)
    faults = [fault_of(turn["text"]) for turn in turns]
    return initials, "".join("d" if i in again and fault != "b" else fault for i, fault in enumerate(faults))


def _beside(state: DataFrame, column: str, step: int) -> DataFrame:
    """state with `beside`: the column's value in the next (1) or previous (-1) block of the conversation, if any."""
    other = state.select((F.col("place") - step).alias("place"), "conv", F.col(column).alias("beside"))
    return state.join(other, ["place", "conv"], "left")


def _settled(numbered: DataFrame) -> DataFrame:
    """(place, repeats, costs at the end, state at the start, last) of each block that may have neighbours."""
    marked = numbered.select("place", "conv", "turns").join(_repeats(numbered), "place", "left")

    def speculate(row: dict) -> tuple:
        initials, faults = _marks(row["turns"], row["repeats"] or [])
        return row["place"], row["conv"], initials, faults, row["repeats"] or [], AT_END, first_costs(initials, faults, AT_END)

    schema = ("place long, conv long, initials array<string>, faults string, repeats array<int>, "
              "costs array<long>, first array<long>")
    state = written(_rows(marked, schema, speculate), "speculative-costs")

    def correct(row: dict) -> tuple:
        end = AT_END if row["beside"] is None else tuple(row["beside"])
        first = corrected_costs(row["initials"], row["faults"], tuple(row["costs"]), tuple(row["first"]), end)
        return *(row[name] for name in ("place", "conv", "initials", "faults", "repeats")), end, first

    wrong = F.coalesce("beside", F.array(*map(F.lit, AT_END))) != F.col("costs")
    while not _beside(state, "first", 1).where(wrong).isEmpty():
        state = written(_rows(_beside(state, "first", 1), schema, correct), "corrected-costs")

    def leave(row: dict) -> tuple:
        last = row["beside"] is None
        ends = [cheapest_edits(row["initials"], row["faults"], tuple(row["costs"]), start, last)[2] for start in range(4)]
        return row["place"], row["conv"], row["repeats"], row["costs"], last, ends

    traced = _rows(_beside(state, "first", 1), "place long, conv long, repeats array<int>, costs array<long>, last boolean, "
                   "ends array<int>", leave)
    begun = F.coalesce("beside", F.lit(_START))
    state = written(traced.withColumn("start", F.lit(_GUESS)).withColumn("end", F.get("ends", "start")), "block-ends")
    while not _beside(state, "end", -1).where(begun != F.col("start")).isEmpty():
        state = written(_beside(state, "end", -1).withColumn("start", begun).drop("beside")
                        .withColumn("end", F.get("ends", "start")), "block-ends")
    return state.select("place", "repeats", "costs", "start", "last")


# --- Whole conversations ------------------------------------------------------------


def repair_conversations(turns: DataFrame, block_turns: int = 1000, block_bytes: int = 16 << 20) -> DataFrame:
    """Repaired conversations from rows (conv_id, turn, role, text), in blocks of bounded size.

    Turns follow their number, nulls first, then role and text.  Blank turns and those whose role and
    text were seen earlier in the conversation must go.  Of the cheapest repairs, that whose edits come
    first in the alphabet is chosen.  Null roles and texts are empty; rows without a conv_id are one
    conversation.  Other columns are left out.

    Columns: conv_id; block, which orders the blocks of a conversation; whole, if it surely has no
    others; turns as given; faults (b blank, d duplicate, t cut off, else a full stop) and edits, a letter
    each; cost; repaired, the resulting turns.
    """
    rows = turns.select(id_order(F.col("conv_id")).alias("conv"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    blocks = written(_blocks(rows, block_turns, block_bytes), "conversations")
    numbered = _numbered(blocks)
    context = written(numbered.select("part", "number", "place").join(_settled(numbered), "place"), "block-context")

    def repair(row: dict) -> tuple:
        whole = row["place"] is None
        initials, faults = _marks(row["turns"], None if whole else row["repeats"])
        costs, start, last = (AT_END, _START, True) if whole else (tuple(row["costs"]), row["start"], row["last"])
        edits, cost, _, states = cheapest_edits(initials, faults, costs, start, last)
        return (row["conv"], row["place"] or 0, whole, row["turns"], faults, edits, cost,
                _repaired(row["turns"], edits, states))

    done = _rows(blocks.join(context, ["part", "number"], "left"),
                 "conv_id long, block long, whole boolean, turns array<struct<turn:long,role:string,text:string>>, "
                 "faults string, edits string, cost long, repaired array<struct<role:string,text:string>>", repair)
    return done.withColumn("conv_id", F.nullif("conv_id", id_order(F.lit(None))))


def summarise_repairs(blocks: DataFrame) -> DataFrame:
    """One row for each conversation of repair_conversations: what was wrong, the edits and a digest of the result.

    gaps counts the numbers missing between the smallest and greatest turn; blank, duplicate and truncated
    the turns by fault; illegal the neighbours that no sound conversation has.  audit holds all edits.
    repaired_sha256 is taken over `role:text` of the repaired turns, joined by line feeds; the text of a long
    conversation passes its task block by block.
    """
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    pairs = F.zip_with(initials, F.slice(initials, 2, F.greatest(F.size("turns") - 1, F.lit(0))), lambda a, b: F.concat(a, b))
    numbers = F.filter(F.transform("turns", lambda t: t["turn"]), lambda n: n.isNotNull())
    said = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    light = blocks.select(
        "conv_id", "block", "cost", "edits", F.size("repaired").alias("left"),
        *[(F.length("faults") - F.length(F.replace("faults", F.lit(f)))).alias(f) for f in "bdt"],
        F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).alias("illegal"),
        F.get(initials, F.lit(0)).alias("first"), F.element_at(initials, -1).alias("last"),
        F.array_min(numbers).alias("least"), F.array_max(numbers).alias("most"), F.size(F.array_distinct(numbers)).alias("numbers"),
        F.when(F.col("whole"), F.sha2(said.cast("binary"), 256)).alias("digest"), F.when(~F.col("whole"), said).alias("said"))
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def summed(parts: Iterator[dict]) -> dict:
        total = dict.fromkeys(("b", "d", "t", "illegal", "cost", "numbers"), 0)
        edits, sha, digest, started, least, most, last = [], hashlib.sha256(), None, False, None, None, None
        for part in parts:
            for name in total:
                total[name] += part[name]
            total["illegal"] += last is not None and last + part["first"] not in ("su", "ua", "au")
            total["numbers"] -= most is not None and part["least"] == most  # a turn number on both sides
            least = part["least"] if least is None else least
            most, last, digest = part["most"] if part["most"] is not None else most, part["last"], part["digest"]
            edits.append(part["edits"])
            if part["said"] is not None and part["left"]:
                sha.update(("\n" * started + part["said"]).encode("utf-8"))
                started = True
        gaps = 0 if most is None else most - least + 1 - total["numbers"]
        return dict(zip(fields.names, (part["conv_id"], gaps, total["b"], total["d"], total["t"], total["illegal"], total["cost"],
                                       "".join(edits), digest or sha.hexdigest()), strict=True))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in slices(batches, 16 << 20) for row in batch.to_pylist())
        for some in batched((summed(group) for _, group in groupby(parts, itemgetter("conv_id"))), 10_000):
            yield pa.RecordBatch.from_pylist(list(some), fields)

    return light.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(summarise, schema)
