"""Preference data for training: one prompt and two masked completions for each pair of conversations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.vocabulary import load_encoding, read_vocabulary

MASKED = -100
Turn = dict[str, str | None]


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's roles and texts in the order of turn.

    Exact repetitions of a row count once; turns with the same number are ordered by role and text;
    turns without a number come first.  Rows without conv_id are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def render(turn: Turn) -> tuple[str, str]:
    """(head, body) of a turn; what the role says ends with a mark that the model learns to write."""
    return f"<|{turn['role'] or 'unknown'}|>\n", f"{turn['text'] or ''}<|end|>\n"


def shared_turns(chosen: list[Turn], rejected: list[Turn]) -> int:
    """Length of the longest common prefix of two conversations."""
    return next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))


def format_preferences(pairs: DataFrame, vocabulary: str, trained_role: str = "assistant") -> DataFrame:
    """pairs (id, chosen, rejected) as prompt, prompt_ids and, for each side, completion, ids and labels.

    chosen and rejected are arrays of (role, text).  The turns that both begin with are rendered
    once, as the prompt; the rest of each is its completion.  labels repeat the ids of what
    trained_role says and are -100 elsewhere.  Equal conversations have empty completions; a null
    conversation is an empty one, a null text an empty text and a null role `unknown`.
    """
    sent = pairs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def completion(turns: list[Turn], encode) -> tuple[str, list[int], list[int]]:
        text, ids, labels = "", [], []
        for turn in turns:
            for part, trained in zip(render(turn), (False, turn["role"] == trained_role)):
                own = encode(part)
                text += part
                ids += own
                labels += own if trained else [MASKED] * len(own)
        return text, ids, labels

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(sent.value).encode_ordinary
        for batch in batches:
            out = []
            for chosen, rejected in zip(batch.column("chosen").to_pylist(), batch.column("rejected").to_pylist()):
                chosen, rejected = chosen or [], rejected or []
                shared = shared_turns(chosen, rejected)
                out.append((*completion(chosen[:shared], encode)[:2], *completion(chosen[shared:], encode),
                            *completion(rejected[shared:], encode)))
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["id", *names])

    ids = pa.list_(pa.int32())
    names = ["prompt", "prompt_ids", "chosen", "chosen_ids", "chosen_labels", "rejected", "rejected_ids", "rejected_labels"]
    types = [pa.string(), ids, pa.string(), ids, ids, pa.string(), ids, ids]
    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'array<int>'}" for name, kind in zip(names, types))
    return pairs.select("id", "chosen", "rejected").mapInArrow(rows, f"id {dict(pairs.dtypes)['id']}, {schema}")
