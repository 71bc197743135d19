"""Quality scores from boosted trees over statistics of a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus, held_out, labelled_sample, stored
from quarry.llm.words import run_hashes, run_starts, slices, words_of
from quarry.operators.trees import tree_nodes

_SIGNS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "symbol": "#*$%&|<>@^~\\{}[]=+_/",
          "stop": ".!?", "comma": ",;:'\"()-", "line": "\n"}
STATISTICS = ("words", "word_bytes", *_SIGNS, "distinct_words", "repeated_runs")
_CLASS = np.zeros(256, np.int64)
for _number, _signs in enumerate(_SIGNS.values(), 1):
    _CLASS[[ord(c) for c in _signs]] = _number


def _repeats(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many values of each text are not the first of their kind in it."""
    order = np.lexsort((hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text: number of words, and the others as shares of it. All 0 without words."""
    words, n = words_of(texts), len(texts)
    of_byte = np.repeat(np.arange(n), np.diff(words.offsets))
    signs = np.bincount(of_byte * (len(_SIGNS) + 1) + _CLASS[words.data], minlength=n * (len(_SIGNS) + 1)).reshape(n, -1)[:, 1:]
    text, hashes = words.text_of_word(), words.hashes()
    size = np.bincount(text, words.ends - words.starts, minlength=n)
    runs = np.flatnonzero(run_starts(words.first, 5)[:max(0, len(hashes) - 4)])
    repeated = _repeats(run_hashes(hashes, 5)[runs], text[runs], n)
    count = words.counts
    shares = np.column_stack([size, signs, count - _repeats(hashes, text, n), repeated]) / np.maximum(count, 1)[:, None]
    return np.where(count[:, None] > 0, np.column_stack([count, shares]), 0.0)


@dataclass
class FlatTrees:
    """All nodes of all trees in one set of arrays. A leaf is its own child, so every path takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float = 0.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row, all rows and trees at once."""
        if not len(self.roots):
            return np.full(len(rows), self.base)
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def flatten(model) -> FlatTrees:
    """Arrays of a fitted gradient-boosted classifier; leaf values include the tree's weight."""
    columns: list[list] = [[], [], [], [], []]
    roots, depth = [], 0
    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(first := len(columns[0]))
        for node in tree_nodes(tree):
            leaf = node.feature is None
            own = first + node.id
            row = (0 if leaf else node.feature, 0.0 if leaf else node.threshold, own if leaf else first + node.left,
                   own if leaf else first + node.right, node.prediction * weight)
            for column, value in zip(columns, row):
                column.append(value)
            depth = max(depth, node.depth)
    return FlatTrees(np.array(roots), *map(np.array, columns), depth)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 20_000, trees: int = 20,
                  depth: int = 4, bins: int = 64) -> FlatTrees:
    """Boost histogram trees on the statistics of at most about ``most`` labelled documents.

    With no labels every score is 0.5; with labels of one class, that class.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("label"), pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))],
                                  ["label", "statistics"])

    sample = stored(labelled_sample(docs, labels, label, most).select("label", "text")
                    .mapInArrow(scan, "label int, statistics array<double>"))
    n, positive = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if positive in (0, n):
        nothing = np.zeros(0)
        return FlatTrees(np.zeros(0, int), nothing, nothing, nothing, nothing, nothing, 0, positive / n if n else 0.5)
    boosting = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth, maxBins=bins,
                             stepSize=0.3, minInstancesPerNode=5, seed=1)
    return flatten(boosting.fit(sample.select("label", array_to_vector("statistics").alias("features")).coalesce(8)))


def quality_scores(docs: DataFrame, model: FlatTrees) -> DataFrame:
    """doc_id and score (0 to 1) of every document; null and empty texts are scored on statistics of 0.

    Repeated rows and null ids come back as they are; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(statistics(batch.column("text"))))],
                                  ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document by a model trained on the labelled ones."""
    docs = corpus(spark, base_dir)
    scores = quality_scores(docs, train_quality(docs, corpus(spark, base_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
