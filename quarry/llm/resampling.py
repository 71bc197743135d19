"""Drawing documents that resemble a target text collection (importance resampling over hashed word runs)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from quarry.llm.tables import corpus, stored
from quarry.llm.words import pieces, slices
from quarry.operators.ordering import global_row_number

#: A word is a run of ASCII letters and digits and of all characters beyond ASCII.
_WORD, _GAP = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@cache
def _splitter() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)


def _words(text: str) -> list[tuple[str, int]]:
    """The words of a lower-cased text with their lengths in UTF-8 bytes."""
    split = PreTokenizedString(text)
    _splitter().pre_tokenize(split)
    return [(word, end - start) for word, (start, end), _ in split.get_splits("original", "byte")]


def run_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of ``text``, and the bucket of every run of 1 to ``longest`` consecutive words.

    Letters A-Z are lower-cased. A run's words are joined by one space; its bucket is
    the crc32 of the UTF-8 bytes modulo ``buckets``. Repeated runs count each time.
    """
    n_words, before, found = 0, [], []
    for piece in pieces((text or "").encode().lower().decode(), _GAP):
        new = _words(piece)
        words = before + new
        clean = " ".join(word for word, _ in words).encode()
        ends = np.cumsum(np.fromiter((size + 1 for _, size in words), np.int64, len(words))) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(words)].tolist()
        ends = ends.tolist()
        for length in range(1, longest + 1):
            first = max(0, len(before) - length + 1)  # earlier runs ended in the piece before
            found.append(np.fromiter((crc32(clean[a:b]) for a, b in zip(starts[first:], ends[first + length - 1:])), np.uint32))
        n_words += len(new)
        before = words[len(words) - longest + 1:] if longest > 1 and len(words) >= longest else words if longest > 1 else []
    return n_words, (np.concatenate(found) % np.uint32(buckets)).astype(np.uint16) if found else np.zeros(0, np.uint16)


def hashed_runs(docs: DataFrame, longest: int, buckets: int, key: str | None = None) -> DataFrame:
    """(key, n_words, runs) of every document; ``runs`` holds its buckets as 16-bit numbers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, runs = zip(*(run_buckets(t, longest, buckets) for t in batch.column("text").to_pylist()))
            columns = [pa.array(n_words, pa.int64()), pa.array([r.tobytes() for r in runs], pa.binary())]
            yield pa.record_batch([batch.column(key), *columns] if key else columns, [key, "n_words", "runs"][not key:])

    kind = f"`{key}` {docs.schema[key].dataType.simpleString()}, " if key else ""
    return docs.select(*[key] * bool(key), "text").mapInArrow(scan, f"{kind}n_words long, runs binary")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; every task counts its own rows before the counts are added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_buffer(), np.uint16), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over its share in the corpus, rounded down.

    Every bucket counts once more than it occurs, so none has a share of zero.
    """
    s, t = corpus_counts.astype(float), target_counts.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
                       buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words.

    Word runs of both collections are counted in hashed buckets, and a document's
    ``weight`` is the mean gain of its runs. Adding Gumbel noise, seeded by the
    document id, and taking the highest scores draws without replacement with
    chances in proportion to exp(weight / 1000). Returns doc_id, n_features, weight,
    score and rank (1 is the highest score; null for documents not drawn).

    Null and empty texts have no runs and weight 0, and are too short to be drawn.
    Repeated rows are drawn one by one; of equal scores the smaller doc_id comes
    first, and a null doc_id last. An empty target makes common runs less likely.
    Only ``buckets`` counts (65,536 at most) pass through the driver.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be 1 to 65536")
    featured = stored(hashed_runs(docs, longest, buckets, "doc_id"))
    gain = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_counts(featured, buckets), bucket_counts(hashed_runs(target, longest, buckets), buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(r.as_buffer(), np.uint16) for r in batch.column("runs")]
            weights = [int(gain.value[r].sum()) // max(1, len(r)) for r in own]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array(map(len, own), pa.int64()),
                                   pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = featured.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = global_row_number(scored.where(long_enough), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return resample_to_target(corpus(spark, base_dir), corpus(spark, base_dir, "benchmark"))
