"""Quality rules: fixed limits, then boosted trees over statistics of the whole text.

The trees learn from a bounded sample of labelled documents which texts are good and not toxic.
Words that mark toxic texts are found in the same sample and counted as one more statistic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.boosting import Forest, fit_forest
from starkit.llm.tables import free_name, table, words, written

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WHITE = " \t\n\r\x0b\x0c"
# How the score may move as each statistic grows: size, word length, symbols, repeated lines, repeated words,
# distinct words, capitals, other marks, words in a line, flagged words.
_SIGNS = [0, 0, -1, -1, -1, 0, -1, -1, 0, -1]
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?.,;:-_/\\\"'()[]{}=+~^`@"


def repeated_words(numbers: np.ndarray, window: int = 3) -> int:
    """Positions inside a run of `window` numbers that occurs twice or more, its first occurrence included."""
    if len(numbers) <= window:
        return 0
    runs = numbers[:len(numbers) - window + 1]
    for shift in range(1, window):
        runs = runs * (int(numbers.max()) + 1) + numbers[shift:len(numbers) - window + 1 + shift]
        runs = np.unique(runs, return_inverse=True)[1]
    twice = (np.bincount(runs) > 1)[runs]
    edges = np.zeros(len(numbers) + 1, np.int64)
    edges[:len(runs)] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: str | None, flagged: frozenset[bytes]) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the values that the trees read; null is an empty text.

    Words are compared as written, but for the flagged ones, which are in lower case.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    tokens = raw.split()
    number: dict[bytes, int] = {}
    numbers = np.array([number.setdefault(w, len(number)) for w in tokens], dtype=np.int64)
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    counts = [len(tokens), len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, SYMBOLS)),
              len(lines) - len(set(lines)), repeated_words(numbers)]
    n, chars = max(1, len(tokens)), max(1, counts[1])
    return counts, [
        np.log1p(len(tokens)), counts[1] / n, counts[2] / n, counts[3] / max(1, len(lines)), counts[4] / n,
        len(number) / n, (len(raw) - len(raw.translate(None, _CAPITALS))) / chars,
        (len(raw) - len(raw.translate(None, _MARKS))) / chars, min(200.0, n / max(1, len(lines))),
        float(len(flagged.intersection(words(text))))]


def _flagged_words(sample: DataFrame, most: int) -> frozenset[bytes]:
    """Words that at least one in 50 toxic texts has, five times as often as the others."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(w, toxic) for text, toxic in zip(*(c.to_pylist() for c in batch.columns)) for w in set(words(text))]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()),
                                              pa.array([t for _, t in found], pa.int64())], ["word", "toxic"])

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = sample.select("text", "toxic").mapInArrow(rows, "word binary, toxic long").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    chosen = seen.where((F.col("bad") >= max(3, toxic / 50))
                        & (F.col("bad") * max(1, total - toxic) > 5 * (F.col("all") - F.col("bad")) * toxic))
    return frozenset(bytes(row.word) for row in chosen.orderBy(F.desc("bad"), "word").limit(most).collect())


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                most_flagged: int = 200) -> tuple[Forest, frozenset[bytes]]:
    """Trees and flagged words learned from at most sample_rows labelled documents.

    labels has doc_id, quality and toxic (0 or 1); a good document has quality 1 and is not toxic.
    The sample is the labels with the smallest hashes of doc_id.  Labels without quality are left
    out, a null toxic counts as 0, and labels without a document have no effect.
    """
    usable = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", "quality", F.coalesce("toxic", F.lit(0)).cast("long").alias("toxic")))
    # Only hashes low enough to matter take part in the final choice.
    highest = min(1.0, 1.2 * sample_rows / max(1, usable.count())) * 2.0**64 - 2.0**63
    chosen = (usable.where(F.xxhash64("doc_id") <= F.lit(highest)).orderBy(F.xxhash64("doc_id"), "quality", "toxic")
              .limit(sample_rows))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    flagged = _flagged_words(sample, most_flagged)
    read = F.pandas_udf(lambda texts: pd.Series([text_statistics(t, flagged)[1] for t in texts]), "array<double>")
    rows = sample.select(F.expr("CASE WHEN quality = 1 AND toxic = 0 THEN 1 ELSE 0 END").alias("good"),
                         read("text").alias("x")).limit(sample_rows).toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(_SIGNS))
    return fit_forest(x, rows["good"].to_numpy(dtype=float), _SIGNS), flagged


def _scorer(forest: Forest, flagged: frozenset[bytes]) -> Callable[..., Column]:
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS) + ", score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [text_statistics(text, flagged) for text in texts]
        out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS, dtype="int64")
        x = np.array([values for _, values in found], dtype=float).reshape(-1, len(_SIGNS))
        return out.assign(score=forest.score(x))

    return score


def judge_quality(docs: DataFrame, labels: DataFrame, **sampling: int) -> DataFrame:
    """docs plus the COUNTS of each text, score, base_failed and kept.

    base_failed: under 50 words, or more than half of the words in repeated three-word runs.  kept:
    not base_failed, and the trees find the text more likely good than not.  Null texts have no
    words and fail.  Input columns with the names of added ones are replaced.
    """
    result = free_name(docs, "_quality")
    out = docs.withColumn(result, _scorer(*fit_quality(docs, labels, **sampling))("text"))
    out = out.withColumns({name: F.col(f"{result}.{name}") for name in [*COUNTS, "score"]}).drop(result)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") > 0))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs, unchanged, that the quality rules keep."""
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return judge_quality(whole, labels).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "score")
