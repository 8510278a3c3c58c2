import random
import re

import numpy as np

from starkit.llm.boosting import fit_forest
from starkit.llm.quality import judge_quality, keep_good_documents, repeated_words, text_statistics


def test_forest_learns_and_stays_monotonic():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (rng.random(3000) < 0.1)).astype(float)
    forest = fit_forest(x[:2000], y[:2000], [1, -1, 0], trees=30)
    assert ((forest.score(x[2000:]) > 0) == (x[2000:, 0] > 0.5)).mean() > 0.95
    for feature, sign in ((0, 1), (1, -1)):
        line = np.tile(rng.random(3), (200, 1))
        line[:, feature] = np.linspace(0, 1, 200)
        assert (sign * np.diff(forest.score(line)) >= -1e-12).all()


def test_forest_of_one_class_is_constant():
    for labels in (np.ones(5), np.zeros(5), np.zeros(0)):
        assert len(set(fit_forest(np.ones((len(labels), 2)), labels, [0, 0]).score(np.eye(2)))) == 1


def test_repeated_words_by_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.randrange(3) for _ in range(rng.randrange(14))]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert repeated_words(np.array(words, np.int64)) == len(covered)


def test_counts():
    counts, _ = text_statistics("Ab |é#\n\n x\t\n x\t\nx", frozenset())
    assert counts == [5, 8, 2, 1, 0]


def test_counts_by_brute_force():
    # Made-up texts in which words and lines differ by case and by white space.
    rng = random.Random(9)
    for _ in range(400):
        text = "".join(rng.choice(["The", "the", "cat", "#é", "|", "x"]) + rng.choice([" ", " ", "\n", "\t\n", "\u00a0", "\r "])
                       for _ in range(rng.randrange(16)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [words[i:i + 3] for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert text_statistics(text, frozenset())[0] == [
            len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)]


def test_verdicts_on_held_out_texts(spark):
    # Made-up texts: plain words are good, words with marks are bad, one insult makes a text toxic.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
        bad, toxic = i % 4 == 0, i % 5 == 1
        text = " ".join(w + "##" * bad for w in words) + " nitwit" * toxic
        rows.append((i, text, bad or toxic))
        if i < 300:
            labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, reject boolean")
    labels = spark.createDataFrame([*labels, (None, 1, 0), (9999, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    wrong = judge_quality(docs, labels).where("doc_id >= 300 AND kept = reject").count()
    assert wrong <= 2
    assert keep_good_documents(docs, labels).columns == docs.columns


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int")
    judged = judge_quality(odd_docs, labels)
    assert judged.count() == odd_docs.count() and judged.where("kept").count() == 0
    assert judged.where("doc_id = 7").first().word_chars == 30_000
    assert judge_quality(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert judge_quality(no_docs, labels).count() == 0
