import random

import pytest

from starkit.llm.passages import drop_repeated_passages


def expected(docs, size):
    """Brute force over (id, text): words that stay, and how many went."""
    words = {i: (text or "").split() for i, text in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), (i, at))
    out = {}
    for i, own in words.items():
        gone = {at + j for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] != (i, at) for j in range(size)}
        out[i] = (" ".join(w for j, w in enumerate(own) if j not in gone), len(own), len(gone))
    return out


@pytest.mark.parametrize("size, vocabulary", [(20, 400), (20, 2), (5, 3), (6, 40)])
def test_equals_brute_force(spark, size, vocabulary):
    pick = random.Random(size * vocabulary)

    def some(n):
        return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]

    passages = [some(pick.randrange(size, 3 * size)) for _ in range(4)]
    docs = []
    for i in range(40):
        parts = [some(pick.randrange(2 * size)), pick.choice(passages), some(pick.randrange(size)), pick.choice(passages)[2:]]
        pick.shuffle(parts)
        docs.append((i * 7 % 41, " \n".join(" ".join(part) for part in parts)))
    docs += [(100, docs[3][1]), (101, docs[3][1]), (102, "a " * 3 * size), (103, None), (104, ""), (105, "A " + "a " * size)]
    found = drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), min_words=size).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected(docs, size)
    assert all(r.n_removed == sum(p.end - p.start for p in r.passages) for r in found)


def test_odd_rows(spark, odd_docs, no_docs):
    found = drop_repeated_passages(odd_docs, min_words=3)
    assert found.count() == odd_docs.count()
    assert set(found.columns) == {*odd_docs.columns, "n_removed", "passages"}
    assert [tuple(r) for r in found.where("doc_id IS NULL").select("text", "n_words", "n_removed").collect()] == [("", 0, 0)]
    assert drop_repeated_passages(no_docs).count() == 0


def test_rows_that_share_an_id_keep_their_words(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text[:-4])], "doc_id long, text string")
    found = {(r.doc_id, r.n_removed) for r in drop_repeated_passages(docs).collect()}
    assert found == {(None, 0), (1, 29), (2, 30)}
