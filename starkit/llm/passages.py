"""Removal of passages that were already used: runs of words that start earlier in the corpus.

Seed and extend.  Every window of min_words words picks the short word run in it whose hash is
smallest as its anchor, so equal windows pick equal anchors wherever they stand.  An anchor is
extended both ways, to the first and last word of the neighbouring windows that picked it; the
stretch between is its segment.  Texts meet on their anchors:

* if an anchor has one segment everywhere, all its windows repeat, and the earliest text keeps them;
* if its segments differ, as at both ends of a copied passage, their windows are compared one by one.

Repeats within one text are found where that text is read.  Overlapping windows join to passages
of maximal length.  One anchor stands for about seven words, so hashes of a seventh of all positions
are shuffled; anchors are counted before they are, so one that every text has costs a row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import free_name, id_order, slices, table, written

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least `size` of each."""
    if len(_powers["up"]) < size:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(2 * size, factor, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"], _powers["down"]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each hash with its bits stirred, so that the smallest one is a fair choice."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


class WordHashes:
    """Hashes of any run of words in a text, from one pass over the words."""

    def __init__(self, words: list[bytes]):
        up, self._down = _power_tables(len(words) + 1)
        values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(words)])))

    def runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._down[starts]

    def all_runs(self, length: int) -> np.ndarray:
        return self.runs(np.arange(len(self._sums) - length), length)


def windows_of(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash and anchor of each window of `size` words, first window and hash of each segment)."""
    if len(words) < size:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    hashes = WordHashes(words)
    seed = max(1, 2 * size // 5)
    anchors = _least(_mixed(hashes.all_runs(seed)), size - seed + 1)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    lengths = np.diff(np.append(starts, len(anchors))) + size - 1
    segments = _mixed(hashes.runs(starts, lengths) + lengths.astype(np.uint64))
    return hashes.all_runs(size), anchors, starts, segments


def _signed(column: np.ndarray) -> pa.Array:
    return pa.array(column.view(np.int64))


def _segment_rows(docs: DataFrame, size: int) -> DataFrame:
    """One row (id, anchor, segment) per text and different segment; docs has the columns id and words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, found = [], [np.zeros((0, 2), np.uint64)]
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                _, anchors, starts, segments = windows_of(text.split(), size)
                own = np.unique(np.stack((anchors[starts], segments), axis=1), axis=0) if len(starts) else found[0]
                ids.append((doc, len(own)))
                found.append(own)
            pairs = np.concatenate(found)
            owner = np.repeat(np.array([i for i, _ in ids], np.int64), [n for _, n in ids])
            yield pa.RecordBatch.from_arrays([pa.array(owner), _signed(pairs[:, 0].copy()), _signed(pairs[:, 1].copy())],
                                             ["id", "anchor", "segment"])

    return docs.mapInArrow(rows, "id long, anchor long, segment long")


def _window_rows(docs: DataFrame, size: int) -> DataFrame:
    """One row (id, anchor, window) per text and different window that picked one of the listed anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc, text, listed in zip(*(column.to_pylist() for column in batch.columns)):
                windows, anchors, _, _ = windows_of(text.split(), size)
                asked = np.isin(anchors, np.array(listed, np.int64).view(np.uint64))
                own = np.unique(np.stack((anchors[asked], windows[asked]), axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), doc, np.int64)), _signed(own[:, 0].copy()),
                                                  _signed(own[:, 1].copy())], ["id", "anchor", "window"])

    return docs.mapInArrow(rows, "id long, anchor long, window long")


def repeated_passages(words: list[bytes], size: int, segments: np.ndarray | None, windows: np.ndarray | None) -> list[tuple[int, int]]:
    """(first word, word after the last) of each maximal passage that the text repeats.

    A window repeats if it stands earlier in the text, or belongs to one of the given segments or windows.
    """
    hashes, _, starts, own = windows_of(words, size)
    if not len(hashes):
        return []
    repeats = np.ones(len(hashes), bool)
    repeats[np.unique(hashes, return_index=True)[1]] = False
    if segments is not None:
        lost = np.isin(own, segments.view(np.uint64))
        repeats |= np.repeat(lost, np.diff(np.append(starts, len(hashes))))
    if windows is not None:
        repeats |= np.isin(hashes, windows.view(np.uint64))
    at = np.flatnonzero(repeats)
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) > size) + 1
    return [(int(part[0]), int(part[-1]) + size) for part in np.split(at, cuts)]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """docs without the words of passages that start earlier, plus n_words (before), n_removed and passages.

    Words stand between ASCII white space and are compared as they are.  A word goes if any window of
    min_words words around it also starts in a row with a smaller id, or earlier in the same text; what
    windows are is decided on the given texts.  Words that stay are joined by one space.  passages lists
    the removed stretches as numbers of their first word and of the word after their last.  Null and
    empty texts have no words.  A null id counts as the smallest; rows that repeat an id are compared
    with other ids only.  Input columns named n_words, n_removed or passages are replaced.
    """
    texts = docs.select(id_order(F.col(id_col)).alias("id"), F.col(text_col).cast("binary").alias("words"))
    # A text of min_words words has at least as many characters and as many spaces between them, less one.
    texts = texts.where(F.octet_length("words") >= 2 * min_words - 1)
    segments = _segment_rows(texts, min_words)
    shared = written(segments.groupBy("anchor").agg(
        F.count("*").alias("uses"), F.min("id").alias("first"), (F.min("segment") != F.max("segment")).alias("differs"))
        .where("uses > 1").select("anchor", "first", "differs"), "shared-anchors")
    met = written(segments.join(shared, "anchor").where("differs OR id > first").groupBy("id").agg(
        F.collect_set(F.when(~F.col("differs"), F.col("segment"))).alias("segments"),
        F.collect_set(F.when(F.col("differs"), F.col("anchor"))).alias("anchors")), "met-anchors")
    windows = written(_window_rows(texts.join(met.where(F.size("anchors") > 0), "id").select("id", "words", "anchors"),
                                   min_words), "anchor-windows")
    early = written(windows.groupBy("anchor", "window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").drop("last"), "shared-windows")
    late = windows.join(early, ["anchor", "window"]).where("id > first").groupBy("id").agg(F.collect_set("window").alias("windows"))
    lost = written(met.select("id", "segments").join(late, "id", "left"), "repeated-windows")

    @F.pandas_udf("text string, n_words long, n_removed long, passages array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, segments: pd.Series, windows: pd.Series) -> pd.DataFrame:
        out = []
        for text, own, seen in zip(texts, segments, windows):
            words = bytes(text).split() if text is not None else []
            spans = repeated_passages(words, min_words, own, seen)
            kept, at = [], 0
            for start, end in spans:
                kept += words[at:start]
                at = end
            kept += words[at:]
            out.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept),
                        [{"start": start, "end": end} for start, end in spans]))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed", "passages"])

    key, result = free_name(docs, "_passage_doc"), free_name(docs, "_passage_result")
    own, seen = free_name(docs, "_passage_segments"), free_name(docs, "_passage_windows")
    joined = (docs.withColumn(key, id_order(F.col(id_col))).join(lost.toDF(key, own, seen), key, "left")
              .withColumn(result, cut(F.col(text_col).cast("binary"), F.col(own), F.col(seen))))
    return (joined.withColumns({text_col: F.col(f"{result}.text"), **{
        name: F.col(f"{result}.{name}") for name in ("n_words", "n_removed", "passages")}}).drop(key, own, seen, result))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed, and the SHA-256 of the words that stay."""
    kept = drop_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
