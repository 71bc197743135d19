"""Documents that contain passages of evaluation benchmarks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus, stored
from quarry.llm.words import fold, mix, slices, words_of

#: Positions of a run of words that count (1) or are ignored (0). However the changes lie, one of these runs is left
#: in every stretch of 12 words or more in which 80% agree.
MASKS = ("110110101", "101011011", "11100000111", "1110111")
_BLOCK = 1 << 23


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that ``mask`` keeps, for the run that starts at each word."""
    n = len(hashes) - len(mask) + 1
    out = np.full(max(0, n), len(mask), np.uint64)
    for i, kept in enumerate(mask):
        if kept == "1" and n > 0:
            out = mix(out ^ hashes[i:i + n])
    return out


def best_overlap(text: np.ndarray, item: np.ndarray, masks: tuple[str, ...] = MASKS, share: float = 0.8, least: int = 13,
                 cells: int = 1 << 20) -> tuple[int, int] | None:
    """First word and number of equal words of the best overlap between the word hashes of a text and of an item.

    Where the two have a seed hash in common they are laid over each other. They overlap
    if ``share`` (in steps of 0.0001) of the words agree over ``least`` words or more, or
    over the whole item when it is shorter. The text is worked through in blocks, and about
    ``cells`` words are compared at a time, so memory doesn't grow when words repeat.
    """
    size, best = len(item), (0, 0)
    own, seeds = [seed_hashes(text, m) for m in masks], [seed_hashes(item, m) for m in masks]
    orders = [np.argsort(s, kind="stable") for s in seeds]
    step, rows = max(1, cells // max(1, size)), max(1, cells // (size + 1))
    for start in range(0, len(text), step):
        shifts = []
        for hashes, seed, order in zip(own, seeds, orders):
            part = hashes[start:start + step]
            low, high = (np.searchsorted(seed[order], part, side) for side in ("left", "right"))
            times = high - low
            rank = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
            shifts.append(np.unique(np.repeat(np.arange(start, start + len(part)), times) - order[rank]))
        shifts = np.unique(np.concatenate(shifts))
        for shift in (shifts[a:a + rows] for a in range(0, len(shifts), rows)):
            if best[1] == size:  # nothing can match more words
                return best
            at, n = _longest(text, item, shift, round(share * 10_000), min(least, size))
            if n > best[1]:
                best = at, n
    return best if best[1] else None


def _longest(text: np.ndarray, item: np.ndarray, shifts: np.ndarray, share: int, needed: int) -> tuple[int, int]:
    """First word and equal words of the best stretch over all ``shifts`` of the item along the text."""
    size, at = len(item), shifts[:, None] + np.arange(len(item))
    inside = (at >= 0) & (at < len(text))
    same = inside & (text[np.clip(at, 0, len(text) - 1)] == item)
    # A match earns what a change costs, in the ratio that makes a stretch worth 0 when `share` of it agrees.
    worth, matches = (np.zeros((len(shifts), size + 1), np.int64) for _ in range(2))
    np.cumsum(np.where(inside, same * 10_000 - share, -10_000 * (size + 1)), axis=1, out=worth[:, 1:])
    np.cumsum(same, axis=1, out=matches[:, 1:])
    # The longest such stretch before each end begins where the worth first is as low as at the end; rows are searched as one.
    row = np.arange(len(shifts))[:, None]
    apart = row * (20_001 * (size + 1) ** 2)
    begin = np.searchsorted((apart - np.minimum.accumulate(worth, axis=1)).ravel(), (apart - worth).ravel())
    begin = begin.reshape(worth.shape) - row * (size + 1)
    equal = np.where(np.arange(size + 1) - begin >= needed, matches - matches[row, begin], 0)
    r, end = np.unravel_index(np.argmax(equal), equal.shape)
    first = begin[r, end]
    return int(shifts[r] + first + np.argmax(same[r, first:end])) if equal[r, end] else 0, int(equal[r, end])


def _hashed_items(benchmark: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """(item, item_id, words, seeds) of the benchmark, stored: hashes of the words and of their spaced runs."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(fold(batch.column("text")))
            own = np.split(words.hashes(), words.first[1:-1])
            seeds = [np.unique(np.concatenate([seed_hashes(h, m) for m in masks])).view(np.int64) for h in own]
            yield pa.record_batch([batch.column("item"), batch.column("item_id"), pa.array([h.tobytes() for h in own], pa.binary()),
                                   pa.array(seeds, pa.list_(pa.int64()))], ["item", "item_id", "words", "seeds"])

    items = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long").alias("item_id"), "text")
    return stored(items.mapInArrow(scan, "item long, item_id long, words binary, seeds array<long>"))


def _seen(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set."""
    out, last = np.ones(len(hashes), bool), np.uint64(8 * len(bits) - 1)
    for cell in (hashes & last, (hashes >> np.uint64(32)) & last):
        out &= (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out


def _seed_filter(seeds: DataFrame, most_bits: int) -> np.ndarray:
    """Two bits for each seed in a bitmap of ``most_bits`` at most, put together block by block in tasks."""
    width = min(most_bits, max(1 << 23, 1 << (64 * max(1, seeds.count())).bit_length()))
    cells = seeds.select(F.explode(F.array(F.col("seed"), F.shiftrightunsigned("seed", 32))).alias("cell")).select(
        F.col("cell").bitwiseAND(F.lit(width - 1)).alias("cell")).distinct()

    def packed(table: pa.Table) -> pa.Table:
        block, own = table.column("block")[0].as_py(), np.zeros(min(_BLOCK, width), bool)
        own[table.column("cell").to_numpy() - block * _BLOCK] = True
        return pa.table({"block": [block], "bits": [np.packbits(own, bitorder="little").tobytes()]})

    bits = np.zeros(width // 8, np.uint8)
    blocks = cells.withColumn("block", F.expr(f"cell div {_BLOCK}")).groupBy("block").applyInArrow(packed, "block long, bits binary")
    for row in blocks.toLocalIterator():
        bits[row["block"] * _BLOCK // 8:(row["block"] + 1) * _BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _suspects(docs: DataFrame, bits: np.ndarray, masks: tuple[str, ...]) -> DataFrame:
    """(doc_id, digest, words, seeds) of the documents with a seed that the filter knows, stored."""
    shared, kind = docs.sparkSession.sparkContext.broadcast(bits), docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(fold(batch.column("text")))
            hashes, text, found = words.hashes(), words.text_of_word(), []
            for mask in masks:
                own = seed_hashes(hashes, mask)
                at = np.flatnonzero(_seen(own, shared.value))
                at = at[text[at] == text[at + len(mask) - 1]]  # not across two texts
                found.append(np.stack([text[at], own[at].view(np.int64)]))
            at, seeds = np.unique(np.concatenate(found, axis=1), axis=1)
            hit, first = np.unique(at, return_index=True)
            rows = batch.take(pa.array(hit))
            yield pa.record_batch([rows.column("doc_id"), rows.column("digest"),
                                   pa.array([hashes[words.first[i]:words.first[i + 1]].tobytes() for i in hit], pa.binary()),
                                   pa.array(np.split(seeds, first[1:]) if len(hit) else [], pa.list_(pa.int64()))],
                                  ["doc_id", "digest", "words", "seeds"])

    texts = docs.where("text is not null").select("doc_id", F.md5("text").alias("digest"), "text")
    return stored(texts.mapInArrow(scan, f"doc_id {kind}, digest string, words binary, seeds array<long>"))


def _found(docs: DataFrame, benchmark: DataFrame, share: float, least: int, masks: tuple[str, ...], most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The suspects, and (digest, item_id, first_word, n_matching) of the texts among them that overlap with an item."""
    items = _hashed_items(benchmark, masks)
    seeds = items.select("item", F.explode("seeds").alias("seed"))
    suspects = _suspects(docs, _seed_filter(seeds.select("seed").distinct(), most_bits), masks)
    texts = stored(suspects.select("digest", "words", "seeds").dropDuplicates(["digest"]))
    pairs = texts.select("digest", F.explode("seeds").alias("seed")).join(seeds, "seed").select(F.col("digest").alias("text"), "item").distinct()
    pairs = pairs.join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
    count = 1 + texts.count() // 50  # some 50 texts are compared in one call

    def compare(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        own, rows = dict(zip(texts.column("digest").to_pylist(), texts.column("words"))), []
        for digest, item_id, item in zip(*(pairs.column(c) for c in ("text", "item_id", "item_words"))):
            text, item = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own[digest.as_py()], item))
            if overlap := best_overlap(text, item, masks, share, least):
                rows.append({"digest": digest.as_py(), "item_id": item_id.as_py(), "first_word": overlap[0], "n_matching": overlap[1]})
        return pa.Table.from_pylist(rows, pa.schema([("digest", pa.string()), ("item_id", pa.int64()), ("first_word", pa.int32()),
                                                     ("n_matching", pa.int32())]))

    texts = texts.select("digest", "words", F.pmod(F.xxhash64("digest"), F.lit(count)).alias("group"))
    pairs = pairs.withColumn("group", F.pmod(F.xxhash64("text"), F.lit(count)))
    return suspects, stored(texts.groupBy("group").cogroup(pairs.groupBy("group")).applyInArrow(
        compare, "digest string, item_id long, first_word int, n_matching int"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least: int = 13,
                       masks: tuple[str, ...] = MASKS, most_bits: int = 1 << 29) -> DataFrame:
    """A row for each document and benchmark item that share a passage: doc_id, item_id, first_word, n_matching.

    Words are compared without letter case (A-Z) and ASCII punctuation. Runs of
    words are hashed by spaced masks that ignore some positions, so a substituted
    word need not hide a copy. The hashes of documents and benchmark are joined, and
    the texts that share one are compared by :func:`best_overlap`. ``n_matching``
    counts the equal words of the stretch with the most, and ``first_word`` is the
    first of them.

    Only documents with a hash that a bitmap of the benchmark's hashes knows take part
    in the join. The bitmap has ``most_bits`` at most; a larger benchmark lets more
    documents through, and none is missed. Items shorter than every mask, null items and
    null or empty documents match nothing. Repeated rows are compared once and
    reported once each.
    """
    suspects, found = _found(docs, benchmark, share, least, masks, most_bits)
    return suspects.select("doc_id", "digest").join(found, "digest").drop("digest")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least: int = 13,
                      masks: tuple[str, ...] = MASKS, most_bits: int = 1 << 29) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`benchmark_overlaps` finds no overlap in."""
    found = _found(docs, benchmark, share, least, masks, most_bits)[1].select(F.col("digest").alias("__digest")).distinct()
    if found.count() <= 1_000_000:  # some 50 MB; more are joined by a shuffle
        found = F.broadcast(found)
    return docs.withColumn("__digest", F.md5("text")).join(found, "__digest", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat a benchmark passage: number of items, and the item repeated at greatest length."""
    found = benchmark_overlaps(corpus(spark, base_dir), corpus(spark, base_dir, "benchmark"))
    return found.groupBy("doc_id").agg(F.count_distinct("item_id").alias("n_items"), F.max("n_matching").alias("n_matching"),
                                       F.max_by("item_id", F.struct("n_matching", "item_id")).alias("item_id"))
