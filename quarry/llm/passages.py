"""Removal of passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import sketches
from quarry.llm.tables import corpus
from quarry.llm.words import Words, run_hashes, run_starts, slices, words_of


def _sliding(pick, values: np.ndarray, span: int) -> np.ndarray:
    """Least or greatest value of every ``span`` neighbours, by doubling."""
    size = 1
    while 2 * size <= span:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = span - size
    return pick(values[:-rest], values[rest:]) if rest else values


class _Windows:
    """Windows of a few texts, each with its anchor: the short run in it with the least hash.

    Equal windows have equal anchors at equal places, so an anchor occurs at
    least as often as any window around it. Only about one run in fourteen is an
    anchor, which is what makes counting them cheap.
    """

    def __init__(self, words: Words, window: int):
        self.hashes = words.hashes()
        self.valid = run_starts(words.first, window)[:max(0, len(self.hashes) - window + 1)]
        short = max(1, window * 2 // 7)
        self.span = window - short + 1
        self.short = run_hashes(self.hashes, short)
        self.anchor = _sliding(np.minimum, self.short, self.span) if len(self.valid) else self.short[:0]

    def anchors(self) -> np.ndarray:
        """Hash of every place that is the anchor of some window, once a place."""
        if not self.valid.any():
            return self.short[:0]
        edge = np.zeros(self.span - 1, np.uint64)
        least = np.concatenate([edge, np.where(self.valid, self.anchor, np.uint64(0)), edge])
        return self.short[_sliding(np.maximum, least, self.span) == self.short]


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word of a run of ``window`` words that also starts anywhere else in the corpus.

    Returns a row per document: doc_id, n_words, n_removed, kept_text (the other
    words, joined by one space). Runs are judged on the input: all copies go,
    the first too. Null and short texts keep all their words; repeated rows and
    rows with equal or null ids count as documents of their own. Other columns
    are ignored.

    1. A count-min sketch of anchors, merged from all tasks, overestimates how
       often each window occurs.
    2. Windows estimated as repeated are counted exactly by hash. Those found
       once were false alarms; each is known with its one document, so only they
       travel back, and a passage in a third of all documents makes no hot key.
    3. Each document drops what its unrefuted windows cover.

    The sketch's size follows the corpus up to a fixed bound; past it the exact
    count gets more windows and the result stays the same.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = sketches.row_width(size // 80)  # an anchor for about 80 bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sketches.count_part((_Windows(words_of(b.column("text")), window).anchors() for b in slices(batches)), width)

    bits = spark.sparkContext.broadcast(
        sketches.repeated_cells(texts.select("text").mapInArrow(count, sketches.PART_SCHEMA), width))

    def suspected(words: Words) -> tuple[_Windows, np.ndarray]:
        found = _Windows(words, window)
        at = np.flatnonzero(found.valid)
        return found, at[sketches.maybe_repeated(found.anchor[at], bits.value, width)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            found, at = suspected(words)
            if not len(at):
                continue
            hashes = run_hashes(found.hashes, window)[at]
            _, one, times = np.unique(hashes, return_index=True, return_counts=True)
            text = np.searchsorted(words.first, at[one], "right") - 1
            yield pa.record_batch(
                [pa.array(hashes[one].view(np.int64)), pa.array(np.minimum(times, 2).astype(np.int32)),
                 batch.column("key").take(pa.array(text)), pa.array((at[one] - words.first[text]).astype(np.int32))],
                ["hash", "times", "key", "start"])

    false_alarms = (texts.select("text", "key").mapInArrow(windows, "hash long, times int, key long, start int")
                    .groupBy("hash").agg(F.sum("times").alias("times"), F.min("key").alias("key"), F.min("start").alias("start"))
                    .where("times = 1").groupBy("key").agg(F.collect_list("start").alias("unique_starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            _, at = suspected(words)
            change = np.zeros(len(words.starts) + 1, np.int32)
            np.add.at(change, at, 1)
            refuted = batch.column("unique_starts")
            lengths = pc.fill_null(pc.list_value_length(refuted), 0).to_numpy(zero_copy_only=False)
            starts = pc.list_flatten(refuted).to_numpy(zero_copy_only=False).astype(np.int64)
            change[starts + np.repeat(words.first[:-1], lengths)] = 0
            change[window:] -= change[:-window].copy() if len(change) > window else 0
            keep = np.cumsum(change)[:-1] == 0
            raw, flags, kept = words.data.tobytes(), keep.tolist(), []
            for i in range(batch.num_rows):
                own = raw[words.offsets[i]:words.offsets[i + 1]].split()
                kept.append(b" ".join(compress(own, flags[words.first[i]:words.first[i + 1]])))
            total = np.concatenate([[0], np.cumsum(~keep)])
            yield pa.record_batch([batch.column("doc_id"), pa.array(words.counts), pa.array(np.diff(total[words.first])),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(false_alarms, "key", "left").select("doc_id", "text", "unique_starts")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses to passages of 35 words or more that the corpus repeats."""
    cut = drop_repeated_passages(corpus(spark, base_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
