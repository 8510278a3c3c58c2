import random

from starkit.llm.preferences import format_preferences, gather_turns
from starkit.llm.vocabulary import default_vocabulary, load_encoding, read_vocabulary

TURNS = "array<struct<role:string,text:string>>"
# Conversations made up for the tests.
ASK, GOOD, BAD, MORE = ("user", "How far is it?"), ("assistant", "Two miles."), ("assistant", "No idea."), ("user", "Thanks")


def test_prompt_once_and_only_answers_trained(spark):
    pairs = spark.createDataFrame([(1, [ASK, GOOD, MORE], [ASK, BAD]), (2, [ASK], [ASK]), (3, None, [BAD]), (4, [(None, None)], [])],
                                  f"id long, chosen {TURNS}, rejected {TURNS}")
    rows = {r.id: r for r in format_preferences(pairs, default_vocabulary()).collect()}
    decode = load_encoding(read_vocabulary(default_vocabulary())).decode
    first = rows[1]
    assert first.prompt == "<|user|>\nHow far is it?<|end|>\n"
    assert first.chosen == "<|assistant|>\nTwo miles.<|end|>\n<|user|>\nThanks<|end|>\n"
    assert decode([i for i in first.chosen_labels if i >= 0]) == "Two miles.<|end|>\n"
    assert decode([i for i in first.rejected_labels if i >= 0]) == "No idea.<|end|>\n"
    assert decode(first.prompt_ids + first.rejected_ids) == first.prompt + first.rejected
    assert (rows[2].chosen, rows[2].rejected) == ("", "") and rows[2].prompt
    assert (rows[3].prompt, rows[3].chosen) == ("", "") and rows[4].chosen == "<|unknown|>\n<|end|>\n"


def test_turns_in_order_without_repeated_rows(spark):
    rows = [(1, 1, *GOOD), (1, 0, *ASK), (1, 0, *ASK), (None, 0, *ASK), (2, None, None, None)]
    turns = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {1: [ASK, GOOD], 2: [(None, None)]}


def test_prompt_and_completions_are_the_whole_conversations(spark):
    # Made-up conversations that share turns at the start, later on or not at all; one text is very long.
    rng = random.Random(4)
    turns = [ASK, GOOD, BAD, MORE, ("user", None), (None, "é 漢字"), ("assistant", "long " * 50_000)]
    rows = [(i, *([rng.choice(turns[:2] if rng.random() < 0.7 else turns) for _ in range(rng.randrange(5))] for _ in range(2)))
            for i in range(60)]
    pairs = spark.createDataFrame(rows, f"id long, chosen {TURNS}, rejected {TURNS}")

    def whole(conversation):
        return "".join(f"<|{role or 'unknown'}|>\n{text or ''}<|end|>\n" for role, text in conversation)

    found = {r.id: r for r in format_preferences(pairs, default_vocabulary()).collect()}
    assert len(found) == len(rows)
    for i, chosen, rejected in rows:
        same = max(n for n in range(5) if chosen[:n] == rejected[:n] and n <= min(len(chosen), len(rejected)))
        r = found[i]
        assert (r.prompt, r.prompt + r.chosen, r.prompt + r.rejected) == (whole(chosen[:same]), whole(chosen), whole(rejected))
        for ids, labels in ((r.chosen_ids, r.chosen_labels), (r.rejected_ids, r.rejected_labels)):
            assert len(ids) == len(labels) and all(label in (-100, own) for own, label in zip(ids, labels))
    assert format_preferences(pairs.limit(0), default_vocabulary()).count() == 0
