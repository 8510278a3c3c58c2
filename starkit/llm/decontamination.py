"""Benchmark decontamination: find and remove training text that repeats test items.

The word windows of the benchmark are looked up in every document.  A window's words are numbered
by a vocabulary of benchmark words only, so a document position can start a hit only where a whole
run of its words is known; those few positions are verified by looking up the exact run of numbers.
Windows travel to the executors in blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import free_name, table

# Everything in ASCII but digits and lower-case letters separates words; all other characters are kept.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_FOUND = ("starts", "ends", "items")


def match_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; null has none."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_SPACED).split() if text else []


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """One row (item, window) per item and distinct run of size words; shorter items are one window."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, windows = [], []
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = match_words(text)
                own = {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else ()
                items.extend([item] * len(own))
                windows.extend(own)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.binary())],
                                             ["item", "window"])

    return (benchmark.select(F.col(id_col).cast("string"), text_col)
            .mapInArrow(rows, "item string, window binary").distinct())


class WindowIndex:
    """Exact look-up of word windows of a few lengths in a long list of words."""

    def __init__(self, rows: list[tuple[str | None, bytes]]):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[bytes, list[str]] = {}
        lengths = set()
        for item, window in rows:
            words = window.split()
            run = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=np.int32)
            lengths.add(len(words))
            self.items.setdefault(run.tobytes(), []).append(item)
        self.lengths = sorted(lengths)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [start, end) of windows that occur in words, and the items that have them."""
        number = self.numbers.get
        run = np.array([number(w, 0) for w in words], dtype=np.int32)
        unknown = np.concatenate(([0], np.cumsum(run == 0)))
        spans, items = [], set()
        for length in self.lengths:
            if length > len(run):
                break
            for start in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist():
                found = self.items.get(run[start:start + length].tobytes())
                if found:
                    spans.append((start, start + length))
                    items.update(found)
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scanner(sent: Broadcast) -> Callable[..., Column]:
    """A column function that adds what a block of windows hits to what earlier blocks found."""

    @F.pandas_udf("n_words long, starts array<int>, ends array<int>, items array<string>")
    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        index = WindowIndex(sent.value)
        for batch in batches:
            rows = []
            for text, starts, ends, items in zip(*batch):
                words = match_words(text)
                spans, named = index.hits(words)
                if starts is not None:
                    spans += zip(starts.tolist(), ends.tolist())
                    named |= set(items)
                spans = _merged(spans)
                rows.append((len(words), [s for s, _ in spans], [e for _, e in spans], sorted(named - {None})))
            yield pd.DataFrame(rows, columns=["n_words", *_FOUND])

    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = 10, block_rows: int = 200_000) -> DataFrame:
    """docs plus n_words, hit_starts, hit_ends (word spans), n_hit (words in them) and hit_items.

    A window is `window` consecutive words of an item; an item of fewer words is one window, one of
    none has no window.  hit_items are the ids, as strings in order, of the items with a window in
    the document.  Null texts have no words; an item with a null id marks words but is not named.
    At most about block_rows windows are broadcast at a time; a benchmark with more is matched in
    several passes that hand on what was found.  Input columns with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, item_col, item_text_col, window)
    blocks = -(-windows.count() // block_rows) or 1
    found = free_name(docs, "_found")
    state = [F.lit(None).cast("array<int>"), F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")]
    out = docs
    for block in range(blocks):
        part = windows if blocks == 1 else windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast([(row.item, bytes(row.window)) for row in part.toLocalIterator()])
        out = out.withColumn(found, _scanner(sent)(F.col(text_col), *state))
        state = [F.col(f"{found}.{name}") for name in _FOUND]
        if block < blocks - 1:
            out = out.checkpoint()

    starts, ends, items = state
    covered = F.aggregate(F.zip_with(ends, starts, lambda end, start: (end - start).cast("long")),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return out.withColumns({"n_words": F.col(f"{found}.n_words"), "hit_starts": starts, "hit_ends": ends,
                            "n_hit": covered, "hit_items": items}).drop(found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs, unchanged, whose text holds no benchmark window."""
    whole = docs.select(F.struct("*").alias("row"), "text")
    return find_benchmark_text(whole, benchmark).where("n_hit = 0").select("row.*")


def documents_with_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows and a digest of the items they come from."""
    marked = find_benchmark_text(table(spark, root, "documents").select("doc_id", "text"),
                                 table(spark, root, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
