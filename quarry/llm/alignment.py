"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and how common each pair of tokens is.

Pairs are counted over the corpus by an external merge. Every task writes its (pair, document) records as runs
sorted by pair, cut into parts by the first tokenizer's id and compressed. Runs are merged a bounded number at a
time until each part has one, and the counts then go back to the runs, whose records turn them into sums per document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.tables import corpus, stored
from quarry.llm.words import pieces, slices

#: A chunk starts at a space that follows a sign other than a blank: both tokenizers start a token there.
_CHUNK, _BOUNDARY = re.compile(r".(?:[^ ]+|(?<=\s) )*", re.DOTALL), re.compile(r"(?<=\S) ")
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

Frame = tuple[np.ndarray, np.ndarray]


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies show printable bytes as themselves and the others, in order, from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAligner:
    """Aligns the tokens of a byte-level BPE file (A) with those of a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces_model: str, most_known: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_model)
        byte, signs = _byte_of_sign(), {i: token for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(byte.get(c, 0) for c in signs.get(i, "")) for i in range(max(signs) + 1)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.vocab_size())]
        if any(re.search(r"\S ", t.decode(errors="replace")) for t in (*self.a_bytes, *self.b_bytes)):
            raise ValueError("tokens that hold a space after another sign can't be aligned chunk by chunk")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own], np.int64) for own in (self.a_bytes, self.b_bytes))
        # How an id is written inside and at the end of its side of a group.
        self.a_signs, self.b_signs = (np.array([f"{i}{end}" for i in range(n) for end in ends], object)
                                      for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")))
        self.most_known: int = most_known
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace(_SPACE, " ").encode()

    def learn(self, chunks: list[str]) -> None:
        """Encode the chunks not known yet; None stands for one that a tokenizer doesn't reproduce."""
        if len(self.known) > self.most_known:
            self.known.clear()
        new = list({c for c in chunks if c not in self.known})
        encoded = self.a.encode_batch_fast(new, add_special_tokens=False)
        # The model puts a space before each text, here the chunk's own.
        for chunk, own, b in zip(new, encoded, self.b.encode([c[1:] for c in new], num_threads=1)):
            a, b, whole = own.ids, b if len(chunk) > 1 else [self.b.piece_to_id(_SPACE)], chunk.encode()
            right = b"".join([self.a_bytes[i] for i in a]) == whole == b"".join([self.b_bytes[i] for i in b])
            self.known[chunk] = (array("i", a).tobytes(), array("i", b).tobytes()) if right else None

    def _align(self, a: np.ndarray, b: np.ndarray) -> tuple[str, np.ndarray]:
        """The groups as text, each ended by a semicolon, and the links: A id in the upper half, B id in the lower."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        upto = np.searchsorted(b_ends, a_ends)  # the B token in which each A token ends
        a_last = b_ends[upto] == a_ends
        since = np.concatenate([[0], (upto + a_last)[:-1]])
        times = upto - since + 1
        links = np.repeat(a.astype(np.int64) << 32, times) | b[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - since, times)]
        b_last = np.zeros(len(b), np.int64)
        b_last[upto[a_last]] = 1
        # A token stands after the other side's tokens of all earlier groups; B tokens also after the A tokens of their own.
        a_upto, b_upto = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
        signs = np.empty(len(a) + len(b), object)
        signs[np.arange(len(a)) + b_upto[np.cumsum(a_last) - a_last]] = self.a_signs[2 * a + a_last]
        signs[np.arange(len(b)) + a_upto[np.cumsum(b_last) - b_last + 1]] = self.b_signs[2 * b + b_last]
        return "".join(signs.tolist()), links

    def text(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """n_a, n_b, n_groups, n_links, digest of the groups, distinct links and how often each occurs."""
        nothing = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not text:
            return nothing
        n_a = n_b = n_groups = 0
        digest, links, times = hashlib.sha256(), [], []
        for piece in pieces(" " + text, _BOUNDARY):
            chunks = _CHUNK.findall(piece)
            self.learn(chunks)
            found = [self.known[c] for c in chunks]
            if None in found:
                return nothing
            a, b = (np.frombuffer(b"".join(own), np.int32) for own in zip(*found))
            groups, own = self._align(a, b)
            digest.update((";" * bool(n_a) + groups[:-1]).encode())
            n_a, n_b, n_groups = n_a + len(a), n_b + len(b), n_groups + groups.count(";")
            for out, new in zip((links, times), np.unique(own, return_counts=True)):
                out.append(new)
        links, times = _summed(links, times)
        return n_a, n_b, n_groups, int(times.sum()), digest.hexdigest(), links, times


@cache
def _aligner(folder: str | None, byte_level: str, pieces_model: str) -> TokenAligner:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return TokenAligner(os.path.join(folder, byte_level), os.path.join(folder, pieces_model))


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> Frame:
    """Distinct keys in order with the sum of their values."""
    if len(keys) == 1:
        return keys[0], values[0]
    keys, values = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first)


def _pack(values: np.ndarray) -> bytes:
    """Compressed differences, which are small in sorted records."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


_DOCUMENT = "run long, doc int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_RECORDS = "part int, frame int, pairs binary, n_docs binary, docs binary, times binary"


def _run(links: list[np.ndarray], times: list[np.ndarray], parts: int, frame_size: int) -> Iterator[dict]:
    """One run's records: by part, sorted by pair, in compressed frames that hold a pair's documents together."""
    if not links:
        return
    docs = np.repeat(np.arange(len(links)), [len(x) for x in links])
    pairs, times = np.concatenate(links), np.concatenate(times)
    part = (pairs >> 32) % parts
    order = np.lexsort((pairs, part))
    pairs, docs, times, part = pairs[order], docs[order], times[order], part[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    n_docs = np.diff(np.append(first, len(pairs)))
    frame = first // frame_size
    cuts = np.flatnonzero(np.diff(frame) | np.diff(part[first])) + 1 if len(first) else []
    for number, at in enumerate(np.split(np.arange(len(first)), cuts) if len(first) else []):
        a, b = first[at[0]], first[at[-1]] + n_docs[at[-1]]
        yield {"part": int(part[a]), "frame": number, "pairs": _pack(pairs[first[at]]), "n_docs": _pack(n_docs[at]),
               "docs": _pack(docs[a:b]), "times": _pack(times[a:b])}


def _scan(aligner: Callable[[], TokenAligner], schema: pa.Schema, parts: int, most_records: int, most_docs: int):
    """Align documents and write runs of ``most_records`` records or so; rows are documents or frames of records."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number, size = aligner(), TaskContext.get().partitionId() << 32, 0
        rows, links, times = [], [], []

        def spilled() -> pa.RecordBatch:
            run = [{"run": number, **r} for r in (*rows, *_run(links, times, parts, 1 << 17))]
            return pa.RecordBatch.from_pylist(run, schema)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                n_a, n_b, n_groups, n_links, digest, pairs, often = own.text(text)
                rows.append({"doc": len(rows), "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                             "n_links": n_links, "groups_sha256": digest})
                links.append(pairs)
                times.append(often)
                size += len(pairs)
                if size >= most_records or len(rows) >= most_docs:
                    yield spilled()
                    rows, links, times, size, number = [], [], [], 0, number + 1
        if rows:
            yield spilled()
    return scan


def _merged(runs: list[Iterator[Frame]]) -> Iterator[Frame]:
    """Merge sorted runs, adding up the counts of equal pairs; one frame of each run is held at a time."""
    heap, held = [], {}

    def advance(i: int) -> None:
        held[i] = next(runs[i], None)
        if held[i] is None:
            del held[i]
        else:
            heapq.heappush(heap, (int(held[i][0][-1]), i))

    for i in range(len(runs)):
        advance(i)
    while heap:
        # No frame to come holds a pair up to the least last one of those held.
        last, ended = heapq.heappop(heap)
        taken = []
        for i, (pairs, n) in held.items():
            if cut := int(np.searchsorted(pairs, last, "right")):
                taken.append((pairs[:cut], n[:cut]))
                held[i] = pairs[cut:], n[cut:]
        advance(ended)
        if taken:
            yield _summed(*zip(*taken))


def _merge_group(table: pa.Table) -> pa.Table:
    """Merge the runs of one group into one."""
    table = table.sort_by([("run", "ascending"), ("frame", "ascending")])
    run, frames = table.column("run").to_numpy(), list(zip(table.column("pairs").to_pylist(), table.column("n_docs").to_pylist()))
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    streams = [((_unpack(p), _unpack(n)) for p, n in frames[a:b]) for a, b in zip(cuts, cuts[1:])]
    out = [{"run": int(run[0]), "part": table.column("part")[0].as_py(), "frame": i, "pairs": _pack(pairs), "n_docs": _pack(n)}
           for i, (pairs, n) in enumerate(_merged(streams))]
    return pa.Table.from_pylist(out, pa.schema([("run", pa.int64()), ("part", pa.int32()), ("frame", pa.int32()),
                                                ("pairs", pa.binary()), ("n_docs", pa.binary())]))


def pair_counts(runs: DataFrame, fan_in: int = 64) -> DataFrame:
    """Frames of every part's pairs with the number of documents that hold each, from (run, part, frame, pairs, n_docs).

    A task merges about ``fan_in`` runs. Merging goes on until each part has one run, so no task's work grows with the corpus.
    """
    n = runs.select("run").distinct().count()
    while True:
        groups = max(1, -(-n // fan_in))
        runs = stored(runs.withColumn("group", F.pmod(F.xxhash64("run"), F.lit(groups))).groupBy("part", "group").applyInArrow(
            _merge_group, "run long, part int, frame int, pairs binary, n_docs binary"))
        if groups == 1:
            return runs
        n = groups


def _give_back(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Per run of one part, each document's sum of counts over its links, and its links with the highest count of their A id."""
    schema = pa.schema([("run", pa.int64()), ("docs", pa.binary()), ("count_sum", pa.binary()), ("n_best", pa.binary())])
    if not len(runs):
        return schema.empty_table()
    frames = sorted(zip(totals.column("frame").to_pylist(), totals.column("pairs").to_pylist(), totals.column("n_docs").to_pylist()))
    pairs, counts = (np.concatenate([_unpack(f[k]) for f in frames]) for k in (1, 2))
    # Pairs of one A id stand together, so its highest count is that of a stretch.
    first = np.flatnonzero(np.concatenate([[True], np.diff(pairs >> 32) != 0]))
    best = counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
    found: dict[int, list] = {}
    for row in runs.select(["run", "pairs", "n_docs", "docs", "times"]).to_batches(max_chunksize=1):
        run, *packed = (c[0].as_py() for c in row.columns)
        own, n_docs, docs, times = map(_unpack, packed)
        at = np.repeat(np.searchsorted(pairs, own), n_docs)
        for out, values in zip(found.setdefault(run, [[], [], []]), (docs, times * counts[at], times * best[at])):
            out.append(values)
    rows = []
    for run, (docs, *sums) in found.items():
        (doc, count_sum), (_, n_best) = (_summed([np.concatenate(docs), docs[0][:0]], [np.concatenate(s), s[0][:0]]) for s in sums)
        rows.append({"run": run, "docs": _pack(doc), "count_sum": _pack(count_sum), "n_best": _pack(n_best)})
    return pa.Table.from_pylist(rows, schema)


def _finish(docs: pa.Table, shares: pa.Table) -> pa.Table:
    """The documents of one run with the sums over all parts."""
    sums = np.zeros((2, len(docs)), np.int64)
    place = np.argsort(docs.column("doc").to_numpy())
    for at, *values in zip(*(shares.column(c).to_pylist() for c in ("docs", "count_sum", "n_best"))):
        sums[:, place[_unpack(at)]] += np.stack([_unpack(v) for v in values])
    return docs.drop_columns(["run", "doc"]).append_column("count_sum", pa.array(sums[0])).append_column("n_best", pa.array(sums[1]))


def align_tokenizers(docs: DataFrame, folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                     pieces_model: str = "piece_bpe_32k.model", parts: int = 32, fan_in: int = 64,
                     most_records: int = 1 << 21, most_docs: int = 20_000) -> DataFrame:
    """Align the tokens of two tokenizers in every text and rate the links between them.

    Both encode the text with one space before it. Where an A and a B token end at
    the same byte, a group ends; tokens whose bytes overlap are linked. A pair of ids
    counts once for every document that links it. Returns per document doc_id, n_a,
    n_b, n_groups, n_links, groups_sha256 (of ``a1,a2|b1;a3|b2,b3``), count_sum
    (the pairs' counts over all links) and n_best (links whose pair has the highest
    count of its A id, ties included).

    Null and empty texts, and texts that a tokenizer doesn't reproduce, have no
    tokens: all numbers are 0 and the digest is ''. Repeated rows count as documents
    of their own and keep their doc_id, null included. Tokenizer files are read by the
    tasks, from ``folder`` or the folder that TOKENIZER_DIR names there.

    A run has ``most_records`` pairs or ``most_docs`` documents, or one document if that has more.
    """
    schema = f"{_DOCUMENT.format(kind=docs.schema['doc_id'].dataType.simpleString())}, {_RECORDS}"
    arrow = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    scan = _scan(lambda: _aligner(folder, byte_level, pieces_model), arrow, parts, most_records, most_docs)
    found = stored(docs.select("doc_id", "text").mapInArrow(scan, schema))
    records, rows = found.where("part is not null"), found.where("part is null").select(*found.columns[:8])
    totals = pair_counts(records.select("run", "part", "frame", "pairs", "n_docs"), fan_in)

    # Each part's counts meet its runs in groups of bounded size, so a part with a very common token is shared by many tasks.
    groups = max(1, -(-rows.select("run").distinct().count() // fan_in))
    runs = records.select("part", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("group"), "run", "pairs", "n_docs", "docs", "times")
    totals = totals.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    shares = runs.groupBy("part", "group").cogroup(totals.groupBy("part", "group")).applyInArrow(
        _give_back, "run long, docs binary, count_sum binary, n_best binary")
    out = rows.drop("run", "doc").schema
    return rows.groupBy("run").cogroup(shares.groupBy("run")).applyInArrow(
        _finish, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out) + ", count_sum long, n_best long")


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of the byte-level and the sentencepiece tokenizer on every document."""
    return align_tokenizers(corpus(spark, base_dir)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
