"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised where they lie; only piece lengths travel.  Pieces are dealt to partitions,
each packs its own best-fit decreasing and proves a lower bound on the sequences it needs by
dual-feasible functions.  A partition that meets its bound is finished but for its emptiest
sequence.  The others hand back the pieces of the emptier half of their sequences.  What comes back
is dealt anew to fewer partitions and packed again, until it fits one partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import table, written
from starkit.llm.vocabulary import default_vocabulary, load_encoding, read_vocabulary


def tokenized_pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0,
                     with_ids: bool = False) -> DataFrame:
    """Pieces of at most `length` tokens: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its text's ids and end_id; null is empty.  Only documents longer than `length`
    are cut, and only their first piece may be shorter.  start counts the ids before the piece;
    ids_crc32 is over the ids as little-endian unsigned 32-bit numbers.  The vocabulary file is
    read by Spark's driver and sent to the tasks.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(sent.value)
        for batch in batches:
            rows = []
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], dtype="<u4")
                starts = [0, *range(len(ids) % length or length, len(ids), length)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    own = ids[start:end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(own), own.astype(np.int32))[:5 + with_ids])
            columns = list(zip(*rows)) or [[]] * (5 + with_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][:5 + with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for these lengths, from dual-feasible functions.

    For a threshold t, lengths over capacity - t count as a full bin, lengths under t as nothing
    and the rest as themselves; no packing can use fewer bins than the sum, for any t.  Rounding
    functions, under which a length is worth its share of k + 1 parts rounded to k, sharpen it.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(capacity // 2 + 1)
    middle = total[capacity - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    best = int((number[-1] - number[capacity - t] + -(-middle // capacity)).max())
    for k in range(1, 21):
        parts = size * (k + 1)
        worth = np.where(parts % capacity == 0, size * k, parts // capacity * capacity)
        best = max(best, -(-int((count * worth).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length: longest first, each into the fullest bin that has room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - left
        left -= length
        if left:
            if not room[left]:
                open_rooms |= 1 << left
            room[left].append(chosen)
    return bins, offsets


def _pack_round(pieces: DataFrame, capacity: int, parts: int, stage: int, last: bool) -> DataFrame:
    """Deal pieces to `parts` partitions and pack each; rows of sequences to repack come back undone."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema(
            [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64()), ("part", pa.int64())]))
        part = rows["part"].to_numpy()
        lengths = rows["length"].to_numpy()
        for own in (np.flatnonzero(part == p) for p in np.unique(part)):
            bins, offsets = best_fit_decreasing(lengths[own], capacity)
            done = np.ones(len(own), bool)
            used = int(bins.max()) + 1
            gap = used - bins_needed(lengths[own], capacity)
            if not last:
                filled = np.bincount(bins, weights=lengths[own], minlength=used)
                loose = np.zeros(used, bool)
                loose[np.argsort(filled, kind="stable")[:used // 2 if gap else 1]] = True
                done = ~loose[bins]
            name = (np.int64(stage) << 56) + (np.int64(part[own[0]]) << 28) + bins
            packed = rows.take(own).drop_columns("part").append_column("sequence_id", pa.array(name)).append_column(
                "offset", pa.array(offsets)).append_column("done", pa.array(done))
            yield from packed.combine_chunks().to_batches()

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "length", "ids_crc32", F.lit(stage)), F.lit(parts)))
    return dealt.repartition(parts, "part").mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long, done boolean")


def pack_pieces(pieces: DataFrame, capacity: int = 2048, part_rows: int = 500_000) -> DataFrame:
    """pieces plus sequence_id and offset, in as few sequences of `capacity` tokens as found.

    pieces has the columns of tokenized_pieces but ids, with lengths from 1 to capacity.  Full
    pieces have a sequence to themselves; a partition packs about part_rows others at a time.
    """
    pieces = written(pieces, "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting, stage, placed = pieces.where(F.col("length") < capacity), 0, [full]
    count, before = waiting.count(), None
    while count:
        parts = -(-count // part_rows)
        packed = written(_pack_round(waiting, capacity, parts, stage, last=parts == 1 or count == before), "packed")
        placed.append(packed.where("done").drop("done"))
        waiting = packed.where("not done").drop("done", "sequence_id", "offset")
        before, count, stage = count, waiting.count(), stage + 1
    out = placed[0]
    for more in placed[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise doc_id and text of docs and pack them into sequences of 2048 tokens."""
    return pack_pieces(tokenized_pieces(docs, vocabulary or default_vocabulary()))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with their place in the training sequences."""
    return pack_documents(table(spark, root, "documents"), vocabulary)
