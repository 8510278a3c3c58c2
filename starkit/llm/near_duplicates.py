"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in at most r bits agree on at least two of r + 2 blocks of bits.  Every
distinct fingerprint is therefore dealt, once for each pair of blocks, to the shard of fingerprints
that have the same bits there, and compared only within it.  A shard is a BK-tree: children hang on
the Hamming distance to their parent, and a search follows only edges within r of its own distance.
Crowded shards are split: each part builds the tree of its own members and is sent the members of
the parts before it as queries, so no task ever holds more than a bounded tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import free_name, id_order, table, words, written
from starkit.operators.components import component_roots

_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over the text's runs of `shingle` words, repeats included; 0 without words.

    A bit is set when it is set in more than half of the runs' XXH64 hashes (seed 42).  A text with
    fewer words is a single run.
    """
    tokens = words(text)
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(shingle))) if len(tokens) >= shingle else [tokens]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(run), 42) for run in runs])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        counts += np.add.reduce(np.unpackbits(hashes[start:start + _CHUNK], axis=1), axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


class BKTree:
    """BK-tree over distinct 64-bit fingerprints that answers many queries in one walk."""

    def __init__(self, members: np.ndarray):
        self.members = members
        self.edges: dict[int, list[tuple[int, int]]] = {}
        waiting = [np.arange(len(members))]
        while waiting:
            group = waiting.pop()
            node, rest = int(group[0]), group[1:]
            if len(rest):
                distance = np.bitwise_count(members[rest] ^ members[node])
                children = [(int(d), rest[distance == d]) for d in np.unique(distance)]
                self.edges[node] = [(d, int(child[0])) for d, child in children]
                waiting.extend(child for _, child in children)

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(member, positions of the queries within radius of it), each member at most once."""
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, asked = waiting.pop()
            distance = np.bitwise_count(queries[asked] ^ self.members[node]).astype(np.int16)
            found = asked[distance <= radius]
            if len(found):
                yield node, found
            for edge, child in self.edges.get(node, ()):
                follow = asked[np.abs(distance - edge) <= radius]
                if len(follow):
                    waiting.append((child, follow))


def shard_links(members: np.ndarray, visitors: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a shard which are connected within radius, one per fingerprint at most."""
    everyone = np.concatenate((members, visitors))
    group = np.arange(len(everyone))
    for node, found in BKTree(members).near(everyone, radius):
        joined = group[found]
        if (joined != group[node]).any():
            merged = np.zeros(len(everyone), bool)
            merged[joined] = merged[group[node]] = True
            group[merged[group]] = min(int(joined.min()), int(group[node]))
    linked = np.flatnonzero(group != np.arange(len(everyone)))
    return everyone[linked], everyone[group[linked]]


def _masks(radius: int) -> list[int]:
    """Bit masks of every pair out of radius + 2 blocks that share the 64 bits evenly."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [(a | b) - (1 << 64) if (a | b) >> 63 else a | b for a, b in combinations(blocks, 2)]


def fingerprint_links(fingerprints: DataFrame, radius: int, tree_size: int = 8192) -> DataFrame:
    """Links (a, b) that connect all of the distinct long values in column fp which differ in at most radius bits."""
    banded = fingerprints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(mask)) for mask in _masks(radius)])).alias("band", "bits"))
    crowded = (banded.groupBy("band", "bits").count().where(F.col("count") > tree_size)
               .select("band", "bits", F.ceil(F.col("count") / tree_size).alias("parts")))
    home = F.pmod(F.xxhash64("fp"), F.col("parts"))
    dealt = (banded.join(crowded, ["band", "bits"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("home", home)
             .withColumn("part", F.explode(F.sequence(F.col("home"), F.col("parts") - 1)))
             .select("band", "bits", "part", (F.col("home") < F.col("part")).alias("visits"), "fp")
             .repartition("band", "bits", "part").sortWithinPartitions("band", "bits", "part", "visits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            rest = now if rest is None else [np.concatenate(pair) for pair in zip(rest, now)]
            new = (rest[0][1:] != rest[0][:-1]) | (rest[1][1:] != rest[1][:-1]) | (rest[2][1:] != rest[2][:-1])
            cuts = [0, *(np.flatnonzero(new) + 1).tolist()]
            yield from _linked(rest, cuts, radius)
            rest = [column[cuts[-1]:] for column in rest]
        if rest is not None:
            yield from _linked(rest, [0, len(rest[0])], radius)

    return dealt.mapInArrow(link, "a long, b long").distinct()


def _linked(columns: list[np.ndarray], cuts: list[int], radius: int) -> Iterator[pa.RecordBatch]:
    """The links of each shard that lies between two cuts of the sorted columns."""
    visits, fps = columns[3], columns[4].view(np.uint64)
    left, right = [], []
    for start, end in zip(cuts, cuts[1:]):
        if end - start > 1:
            own = end - start - int(visits[start:end].sum())
            if own:
                a, b = shard_links(fps[start:start + own], fps[start + own:end], radius)
                left.append(a)
                right.append(b)
    if left:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in (left, right)],
                                         ["a", "b"])


def _fingerprint(text_col: str, shingle: int) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="int64"), "long")(text_col)


def _rooted(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fp, first, root): each fingerprint in marked, the smallest id that has it, and its group."""
    firsts = marked.groupBy("fp").agg(F.min("id").alias("first"))
    roots = component_roots(fingerprint_links(firsts.select("fp"), max_bits))
    return (firsts.join(roots, F.col("fp") == F.col("node"), "left")
            .select("fp", "first", F.coalesce("root", "fp").alias("root")))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fp, component): each row's fingerprint and the smallest id of the group it belongs to.

    Rows are linked when their fingerprints differ in at most max_bits bits, and groups are what
    links connect.  Null and empty texts have fingerprint 0 and are linked like any other.  Rows
    that repeat an id give one row each; a null id counts as the smallest and is returned as null.
    """
    marked = written(docs.select(id_order(F.col(id_col)).alias("id"), _fingerprint(text_col, shingle).alias("fp")), "fingerprints")
    rooted = _rooted(marked, max_bits)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = marked.join(rooted.join(groups, "root").select("fp", "component"), "fp")
    least = id_order(F.lit(None))
    return named.select(F.nullif("id", least).alias("id"), "fp", F.nullif("component", least).alias("component"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Exactly one row of each group of near-duplicates: one with its smallest doc_id, null being the smallest.

    Rows are numbered and stored with their fingerprints, so that repeated ids tell them apart.
    """
    row, mark = free_name(docs, "_row"), free_name(docs, "_fp")
    stored = written(docs.withColumns({row: F.monotonically_increasing_id(), mark: _fingerprint("text", shingle)}), "marked")
    marked = stored.select(id_order(F.col("doc_id")).alias("id"), F.col(row).alias("row"), F.col(mark).alias("fp"))
    first = marked.groupBy("fp").agg(F.min(F.struct("id", "row")).alias("first"))  # before the join, for large groups of copies
    kept = (first.join(_rooted(marked, max_bits).select("fp", "root"), "fp")
            .groupBy("root").agg(F.min("first")["row"].alias(row)).select(row))
    return stored.join(kept, row, "left_semi").select(docs.columns)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_near_duplicates(table(spark, root, "documents"))
    return grouped.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                          F.col("component").alias("component_id"))
