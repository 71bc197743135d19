"""Toxicity scores from a learned lexicon that also catches misspelled terms."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus, held_out, labelled_sample, stored
from quarry.llm.words import slices

_PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&~`“”„«»‘’…-_"
_OPENING, _CLOSING = "\"“„«‘'", "\"”“»’'"
_END = "$"
EXACT, MISSPELLED = 1, 2


class Lexicon:
    """A trie of terms, walked together with a Levenshtein automaton.

    A term that ends in ``$`` is a whole word, which may be misspelled by one edit
    for every five letters; others are stems, and any word that begins with one
    matches. A state of the walk is the set of trie nodes that the letters read so
    far can stand for, with the fewest edits each needs. States are numbered and
    their steps kept, so most words end after a few look-ups.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.edits, self.word, self.stem = [0], [-1], [False]
        for term in terms:
            whole, letters = term.endswith(_END), term.removesuffix(_END)
            allowed, node = len(letters) // 5 if whole else 0, 0
            self.edits[0] = max(self.edits[0], allowed)
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits.append(0)
                    self.word.append(-1)
                    self.stem.append(False)
                node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], allowed)  # the most edits that a term below may need
            if whole:
                self.word[node] = allowed
            else:
                self.stem[node] = True
        self.alphabet = {letter for node in self.children for letter in node}
        self.states: dict[tuple, int] = {}
        self.sets: list[tuple] = []
        self.ends: list[int] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state with these nodes, letters that the word leaves out included; -1 when there is none."""
        waiting = list(reached.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self.children[node].values():
                if edits < self.edits[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    waiting.append((child, edits + 1))
        if not reached:
            return -1
        key = tuple(sorted(reached.items()))
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            hits = [e for node, e in key if e <= self.word[node]]
            self.ends.append(0 if not hits else EXACT if min(hits) == 0 else MISSPELLED)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        """The next state; -1 when no term can follow, -2 when a stem is complete."""
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            same = self.children[node].get(letter)
            if same is not None:
                if self.stem[same] and edits == 0:
                    return -2
                reached[same] = min(edits, reached.get(same, 99))
            if edits < self.edits[node]:  # a letter too many, or another one
                reached[node] = min(edits + 1, reached.get(node, 99))
            for child in self.children[node].values():
                if edits < self.edits[child]:
                    reached[child] = min(edits + 1, reached.get(child, 99))
        return self._state(reached)

    def match(self, word: str) -> int:
        """EXACT, MISSPELLED or 0."""
        state = self.start
        for letter in word:
            letter = letter if letter in self.alphabet else ""
            known = self.steps[state]
            if letter not in known:
                known[letter] = self._step(state, letter)
            state = known[letter]
            if state < 0:
                return EXACT if state == -2 else 0
        return self.ends[state]


class _Matches(dict):
    """Matches of words as they stand in texts; forgets all when full, so memory stays bounded."""

    def __init__(self, lexicon: Lexicon, most: int = 200_000):
        super().__init__()
        self.lexicon, self.most = lexicon, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = self.lexicon.match(word.lower().strip(_PUNCTUATION))
        return found


def context_scores(text: str | None, matches: dict, reach: int = 6) -> list[float]:
    """Evidence of abuse by exact terms, by misspelled ones, and of terms that are only quoted.

    A term counts more for each other one within ``reach`` words. It is quoted if a
    quotation mark opens within ``reach`` words before it and one closes as near
    after it.
    """
    words = (text or "").split()
    hits = [(i, kind) for i, kind in enumerate(map(matches.__getitem__, words)) if kind]
    scores = [0.0, 0.0, 0.0]
    for n, (i, kind) in enumerate(hits):
        near = sum(abs(hits[m][0] - i) <= reach for m in range(max(0, n - reach), min(len(hits), n + reach + 1))) - 1
        opened = any(w[0] in _OPENING for w in words[max(0, i - reach):i + 1])
        quoted = opened and any(w.rstrip(".,;:!?")[-1:] in _CLOSING and w.rstrip(".,;:!?") for w in words[i:i + reach + 1])
        scores[2 if quoted else kind - 1] += 1 + near / 2
    return scores


def learn_lexicon(sample: DataFrame, lift: float = 20.0) -> Lexicon:
    """Terms that mark toxic documents: whole words, and the shortest beginnings of words (4 letters or more).

    ``sample`` has text and label. A term must be ``lift`` times as frequent in toxic
    documents as in others, and used there with so many different pairs of neighbours
    that chance would hardly give any word of the sample as many. Copies of one
    document have the same neighbours, so they count once.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = set()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = [w.strip(_PUNCTUATION) for w in (text or "").lower().split()]
                found.update((w, f"{a} {b}", label) for w, a, b in zip(words, ["", *words], [*words[1:], ""]) if len(w) > 3)
            if found:
                words, around, labels = zip(*found)
                yield pa.record_batch([pa.array(words, pa.string()), pa.array(around, pa.string()), pa.array(labels, pa.int32())],
                                      ["word", "around", "label"])

    uses = (sample.select("text", "label").mapInArrow(scan, "word string, around string, label int")
            .groupBy("word", F.xxhash64("around").alias("around")).agg(F.min("label").alias("label")))
    words = stored(uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    n, toxic, clean = words.agg(F.count("word"), F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    least = 1 + math.ceil(math.log(n + 2) / math.log((toxic + clean + 2) / (toxic + 1)))
    marked = words.withColumn("word", F.concat("word", F.lit(_END)))
    stems = marked.select("toxic", "clean", F.explode(F.expr("transform(sequence(4, length(word)), n -> left(word, n))")).alias("term"))
    often = F.col("toxic") * max(1, clean) >= lift * max(1, toxic) * (F.col("clean") + 0.5)
    # Few terms pass: each has several uses in a sample of bounded size.
    terms = sorted(r["term"] for r in stems.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where((F.col("toxic") >= least) & often).select("term").collect())
    shortest: list[str] = []
    for term in terms:  # sorted: a beginning comes before what it begins
        if not shortest or not term.startswith(shortest[-1]):
            shortest.append(term)
    return Lexicon({*shortest, *(t for t in terms if t.endswith(_END))})


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 20_000) -> DataFrame:
    """doc_id and score (0 to 1) of every document, learned from about ``most`` labelled ones.

    Context scores of lexicon terms go through a logistic regression. Null and empty
    texts get the score of a text without terms, and so does every text if all labels
    are equal or there are none. Repeated rows and null ids come back as they are.
    """
    sample = stored(labelled_sample(docs, labels, label, most))
    lexicon = learn_lexicon(sample)

    def features(key: str):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matches = _Matches(lexicon)
            for batch in slices(batches):
                scores = [context_scores(t, matches) for t in batch.column("text").to_pylist()]
                yield pa.record_batch([batch.column(key), pa.array(scores, pa.list_(pa.float64()))], [key, "scores"])
        return scan

    logs = F.transform("scores", F.log1p)
    known = stored(sample.select("label", "text").mapInArrow(features("label"), "label int, scores array<double>"))
    classes = known.agg(F.count_distinct("label")).first()[0]
    weights, intercept = [0.0, 0.0, 0.0], -4.0
    if classes == 2:
        model = LogisticRegression(regParam=1e-3, standardization=False).fit(
            known.select("label", array_to_vector(logs).alias("features")).coalesce(4))
        weights, intercept = model.coefficients.tolist(), model.intercept
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(features("doc_id"), f"doc_id {kind}, scores array<double>")
    total = sum((F.log1p(F.col("scores")[i]) * w for i, w in enumerate(weights)), F.lit(intercept))
    return scored.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document by a lexicon and weights learned from the labelled ones."""
    scores = toxicity_scores(corpus(spark, base_dir), corpus(spark, base_dir, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
