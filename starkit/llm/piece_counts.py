"""Greedy word-piece counts by an automaton that reads every byte once.

The vocabulary is a trie.  Where a word leaves it, the node's failure link leads to the place that
the rest of the text read so far has in the trie once its longest pieces are taken off, and the node
knows how many pieces those are.  Counting needs only these numbers; no piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starkit.llm.tables import table
from starkit.llm.vocabulary import byte_pieces, default_vocabulary, read_vocabulary


class PieceAutomaton:
    """Counts the pieces of greedy longest-match-first segmentation in time linear in the word."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}  # node << 8 | byte -> node; 0 is the root
        ends, parents = {0: False}, []
        for piece in sorted(pieces):
            node = 0
            for byte in piece:
                edge = node << 8 | byte
                if edge not in self.next:
                    self.next[edge] = len(ends)
                    parents.append((node, byte))
                    ends[len(ends)] = False
                node = self.next[edge]
            ends[node] = node > 0
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        level = [0]
        children: dict[int, list[tuple[int, int]]] = {}
        for child, (parent, byte) in enumerate(parents, 1):
            children.setdefault(parent, []).append((child, byte))
        while level:
            below = []
            for node in level:
                for child, byte in children.get(node, ()):
                    below.append(child)
                    if ends[child]:
                        self.link[child], self.popped[child] = 0, 1
                        continue
                    at, popped = self.link[node], self.popped[node]
                    while at >= 0 and (at << 8 | byte) not in self.next:
                        at, popped = self.link[at], popped + self.popped[at]
                    if at >= 0:
                        self.link[child], self.popped[child] = self.next[at << 8 | byte], popped
            level = below

    def count(self, word: bytes) -> int:
        """Number of pieces; a word that cannot be cut into pieces counts as one unknown piece."""
        node, pieces = 0, 0
        for byte in word:
            while (node << 8 | byte) not in self.next:
                if self.link[node] < 0:
                    return 1
                pieces += self.popped[node]
                node = self.link[node]
            node = self.next[node << 8 | byte]
        while node:
            if self.link[node] < 0:
                return 1
            pieces += self.popped[node]
            node = self.link[node]
        return pieces


@lru_cache(maxsize=1)
def _automaton(content: str) -> PieceAutomaton:
    return PieceAutomaton(byte_pieces(content)[0])


def count_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_pieces): words between ASCII white space and their greedy pieces, for every row of docs.

    Each word is cut with the space before it, as byte-level vocabularies mark where words begin.
    Null and empty texts have neither words nor pieces.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _automaton(sent.value).count
        for batch in batches:
            texts = [(text or "").encode("utf-8", "surrogatepass").split() for text in batch.column(1).to_pylist()]
            lengths = {word: count(b" " + word) for word in {word for text in texts for word in text}}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array([sum(map(lengths.__getitem__, text)) for text in texts], pa.int64())], ["id", "n_words", "n_pieces"])

    return docs.select(id_col, text_col).mapInArrow(rows, f"id {dict(docs.dtypes)[id_col]}, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(table(spark, root, "documents"), default_vocabulary()).withColumnRenamed("id", "doc_id")
