"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import sketches
from quarry.llm.tables import corpus, stored
from quarry.llm.words import BLANKS, slices

_BLANKS = BLANKS.encode()


def _long_lines(text: str | None, least_chars: int) -> dict[bytes, list[int]]:
    """128-bit hash of each line's key (blanks stripped, A-Z lower-cased) -> numbers of the lines that have it."""
    found: dict[bytes, list[int]] = {}
    if text and len(text) >= least_chars:
        for at, line in enumerate(text.encode().split(b"\n")):
            if len(line) >= least_chars:
                key = line.strip(_BLANKS).lower()  # bytes.lower changes A-Z only
                if len(key) >= least_chars and len(key.decode()) >= least_chars:
                    found.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
    return found


def _short(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def drop_common_lines(docs: DataFrame, least_docs: int = 5, least_chars: int = 40) -> DataFrame:
    """Keep a line that ``least_docs`` documents or more share only in the document with the largest id.

    Lines are compared without blanks at either end and with A-Z lower-cased;
    shorter ones than ``least_chars`` code points always stay. Returns doc_id,
    n_lines, n_dropped, kept_text. A null or empty text is one empty line. Each
    row counts as a document: rows that share the largest id all keep the line,
    and a null id is smaller than any other. Other columns are ignored.

    Cells whose counts stop at two, merged from all tasks, tell which hashes may
    occur more than once. Only lines with such a hash are shuffled, to be
    counted exactly. Counting adds up within tasks first, and the join that
    returns the verdict reads stored tables, so adaptive execution can split a
    line that a third of all documents hold.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = sketches.row_width(size // 150)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashes():
            for batch in slices(batches):
                yield _short([k for t in batch.column("text").to_pylist() for k in _long_lines(t, least_chars)])
        yield from sketches.count_part(hashes(), width)

    seen_twice = spark.sparkContext.broadcast(
        sketches.repeated_cells(texts.select("text").mapInArrow(count, sketches.PART_SCHEMA), width))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            of, lines, numbers = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = _long_lines(text, least_chars)
                of += [i] * len(own)
                lines += own.keys()
                numbers += own.values()
            at = np.flatnonzero(sketches.maybe_repeated(_short(lines), seen_twice.value, width))
            rows = batch.select(["doc_id", "key"]).take(pa.array(np.array(of, np.int64)[at]))
            yield pa.record_batch([*rows.columns, pa.array([lines[i] for i in at], pa.binary()),
                                   pa.array([numbers[i] for i in at], pa.list_(pa.int32()))],
                                  ["doc_id", "key", "line", "numbers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = stored(texts.mapInArrow(suspects, f"doc_id {kind}, key long, line binary, numbers array<int>"))
    common = stored(shared.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
                    .where(F.col("n") >= least_docs).select("line", "keeper"))
    goes = F.col("keeper").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") < F.col("keeper")))
    # Repeated rows share a key and have the same lines: a set holds each line number once.
    dropped = (shared.join(common, "line").where(goes).select("key", F.explode("numbers").alias("number"))
               .groupBy("key").agg(F.collect_set("number").alias("numbers")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_lines, n_dropped, kept = [], [], []
            for text, numbers in zip(batch.column("text").to_pylist(), batch.column("numbers").to_pylist()):
                lines, gone = (text or "").split("\n"), set(numbers or ())
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
                kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text or "")
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                   pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept_text"])

    return (texts.join(dropped, "key", "left").select("doc_id", "text", "numbers")
            .mapInArrow(cut, f"doc_id {kind}, n_lines long, n_dropped long, kept_text string"))


def common_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses to lines of 40 characters or more that five documents or more share."""
    cut = drop_common_lines(corpus(spark, base_dir))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
