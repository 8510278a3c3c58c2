"""Removal of lines that many documents share: menus, notices, licence texts, boilerplate.

Lines are compared by a normalised key and its 128-bit hash.  A first pass counts the documents
per hash (combined before the shuffle, so a line of every document costs one row per task) and
notes the greatest document id; a second finds, for each document, the hashes it loses; the text
is rewritten where those meet.  Only hashes and ids are grouped, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import free_name, id_order, table, written


def line_key(line: str, min_chars: int) -> bytes | None:
    """Hash of a line without outer ASCII white space and with A-Z lower-cased; None for short lines."""
    if len(line) < min_chars:
        return None
    key = line.strip(" \t\n\r\x0b\x0c")
    if len(key) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower())


def _line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row (id, hi, lo) per document row and distinct long line."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = {key for line in text.split("\n") if (key := line_key(line, min_chars))}
                ids.extend([doc] * len(own))
                digests.extend(own)
            halves = memoryview(b"".join(digests)).cast("q").tolist() if digests else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(halves[::2], pa.int64()), pa.array(halves[1::2], pa.int64())],
                ["id", "hi", "lo"])

    chosen = docs.where(F.length(text_col) >= min_chars).select(id_order(F.col(id_col)), text_col)
    return chosen.mapInArrow(rows, "id long, hi long, lo long")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """docs with shared lines removed from the text, plus n_lines (before) and n_dropped.

    A line whose key has at least min_chars code points and occurs in at least min_docs rows is
    removed everywhere but in the row with the greatest id that holds it, which keeps all its
    copies.  Other lines stay in order.  Null and empty texts are one empty line.  Rows are
    documents: rows that repeat an id count each, and all rows of the greatest id keep the line;
    a null id sorts before all others.  Input columns named n_lines or n_dropped are replaced.
    """
    hashes = _line_hashes(docs, id_col, text_col, min_chars)
    # Stored, so that the join below has a plain shuffle on each side, whose hot partitions Spark can split.
    shared = written(hashes.groupBy("hi", "lo").agg(F.count("*").alias("holders"), F.max("id").alias("keeper"))
                     .where(F.col("holders") >= min_docs).select("hi", "lo", "keeper"), "shared-lines")
    lost = (hashes.join(shared, ["hi", "lo"]).where("id < keeper")
            .groupBy("id").agg(F.collect_set(F.struct("hi", "lo")).alias("lost"))
            .select("id", F.col("lost.hi").alias("hi"), F.col("lost.lo").alias("lo")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, highs: pd.Series, lows: pd.Series) -> pd.DataFrame:
        out = []
        for text, high, low in zip(texts, highs, lows):
            lines = (text or "").split("\n")
            if high is None:
                out.append((text or "", len(lines), 0))
                continue
            drop = {a.to_bytes(8, "little", signed=True) + b.to_bytes(8, "little", signed=True)
                    for a, b in zip(high.tolist(), low.tolist())}
            kept = [line for line in lines if line_key(line, min_chars) not in drop]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    key, result = free_name(docs, "_line_doc"), free_name(docs, "_line_result")
    high, low = free_name(docs, "_line_hi"), free_name(docs, "_line_lo")
    joined = (docs.withColumn(key, id_order(F.col(id_col)))
              .join(lost.toDF(key, high, low), key, "left")
              .withColumn(result, rewrite(F.col(text_col), F.col(high), F.col(low))))
    return (joined.withColumns({text_col: F.col(f"{result}.text"), "n_lines": F.col(f"{result}.n_lines"),
                                "n_dropped": F.col(f"{result}.n_dropped")})
            .drop(key, high, low, result))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that stays."""
    kept = drop_shared_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
