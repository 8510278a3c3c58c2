import pytest

from starkit.llm.line_dedup import drop_shared_lines

LONG = "This notice is made up and has more than forty characters."


def expected(docs, min_chars, min_docs):
    """Brute force over (id, text) with distinct ids."""
    keys = {i: [line.strip(" \t\n\r\x0b\x0c").encode().lower() for line in text.split("\n")] for i, text in docs}
    out = {}
    for i, text in docs:
        kept = []
        for line, key in zip(text.split("\n"), keys[i]):
            holders = [j for j in keys if key in keys[j]]
            if len(key.decode()) < min_chars or len(holders) < min_docs or i == max(holders):
                kept.append(line)
        out[i] = ("\n".join(kept), len(keys[i]), len(keys[i]) - len(kept))
    return out


@pytest.mark.parametrize("min_docs", [2, 3, 5])
def test_equals_brute_force(spark, min_docs):
    docs = [(1, f"own\n{LONG}\nshort"), (2, f" {LONG.upper()}\t\n{LONG}"), (3, f"{LONG}\nshort"), (7, f"x\n{LONG}\n{LONG}"),
            (5, "short\nown " + "é" * 40), (6, "É" * 40), (8, "É" * 40 + "\r"), (9, "")]
    found = drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_docs=min_docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == expected(docs, 40, min_docs)


def test_odd_rows(odd_docs, no_docs):
    found = drop_shared_lines(odd_docs, min_chars=4, min_docs=2)
    assert found.count() == odd_docs.count()
    assert set(found.columns) == {*odd_docs.columns, "n_dropped"}
    assert [tuple(r) for r in found.where("doc_id IS NULL").select("text", "n_lines", "n_dropped").collect()] == [("", 1, 0)]
    assert drop_shared_lines(no_docs).count() == 0
