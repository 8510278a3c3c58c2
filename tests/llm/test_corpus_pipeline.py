import random

import corpus_pipeline


def test_from_documents_to_sequences(spark, tmp_path):
    # Made-up corpus: texts of plain words are good, those with marks are bad.
    rng = random.Random(3)

    def text(mark=""):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + mark for _ in range(80))

    notice = "This made-up notice stands in many of the texts."
    good = {i: text() for i in range(1, 101)}
    bad = {i: text("##") for i in range(101, 201)}
    item = text()
    docs = [*good.items(), *bad.items(), (1, good[1]), (300, good[1]), (301, good[2] + "\n" + notice), (302, f"{text()} {item}")]
    docs += [(i, f"{text()}\n{notice}") for i in range(310, 320)]
    tables = {
        "documents": ([(i, t, "en", "made up", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i in good), 0) for i in [*good, *bad]], "doc_id long, quality int, toxic int"),
        "benchmark": ([("item", item)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for p in pieces if p.piece == 0) == [*good, *range(310, 320)]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048
