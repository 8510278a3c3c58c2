import random
import re

from starkit.llm.decontamination import drop_contaminated, find_benchmark_text, match_words

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


def rows(spark):
    docs = [(1, f"Before it. {ITEM.upper()}! After it."), (2, ITEM.rsplit(" ", 1)[0]), (3, ITEM.rsplit(" ", 3)[0]),
            (4, "short-item twice: Short item"), (5, None), (6, f"{ITEM} {ITEM}")]
    items = [(10, ITEM), (9, ITEM + " mu"), (2, "short item"), (3, None), (4, "?!"), (None, "twice")]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_spans_items_and_blocks(spark):
    docs, items = rows(spark)
    want = {1: (15, 11, ["10", "9"]), 2: (10, 10, ["10", "9"]), 3: (8, 0, []), 4: (5, 5, ["2"]), 5: (0, 0, []),
            6: (22, 22, ["10", "9"])}
    for block_rows in (200_000, 2):
        found = find_benchmark_text(docs, items, block_rows=block_rows).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in found} == want
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 5]


def test_agrees_with_comparing_every_pair_of_positions(spark):
    # Made-up texts of few words, so that windows overlap, repeat and belong to several items.
    rng = random.Random(3)

    def text(most):
        return "".join(rng.choice(["a", "B", "b", "ç", "7"]) + rng.choice([" ", "-", "\n", ". "]) for _ in range(rng.randrange(most)))

    docs = {i: text(60) for i in range(80)}
    items = {i: text(9) for i in range(12)}
    found = find_benchmark_text(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                spark.createDataFrame(list(items.items()), "item_id long, text string"), window=5, block_rows=7)
    split = {text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
             for text in [*docs.values(), *items.values()]}
    for r in found.collect():
        words, hit, named = split[docs[r.doc_id]], set(), set()
        for item, own in ((item, split[text]) for item, text in items.items() if split[text]):
            size = min(5, len(own))
            for start in range(len(words) - size + 1):
                if any(words[start:start + size] == own[i:i + size] for i in range(len(own) - size + 1)):
                    hit.update(range(start, start + size))
                    named.add(str(item))
        assert (r.n_words, r.n_hit, r.hit_items) == (len(words), len(hit), sorted(named))


def test_words_split_at_ascii_marks_only():
    assert match_words("A-b_c É’s 1.5") == ["a".encode(), b"b", b"c", "É’s".encode(), b"1", b"5"]


def test_odd_rows(odd_docs, no_docs, spark):
    items = rows(spark)[1]
    kept = drop_contaminated(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert drop_contaminated(no_docs, items).count() == 0
