"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus, stored
from quarry.llm.words import slices

_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint: a bit is set if more than half of the shingles' XXH64 hashes have it.

    Words are split at ASCII blanks with A-Z lower-cased; fewer words than a
    shingle has are one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts, ends[min(shingle, len(words)) - 1:])
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in pairs), np.uint64)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        own = hashes[part:part + (1 << 16)]
        votes += np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str, shingle: int) -> DataFrame:
    """(key, fingerprint) of every document; the unsigned fingerprint's bits are in a long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([simhash(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(key), pa.array(prints.view(np.int64))], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(scan, f"`{key}` {kind}, fingerprint long")


def _ball(radius: int, segment_bits: int = 16) -> Column:
    """Bits to flip to reach every value within ``radius`` (0 to 2), segment by segment, with their number."""
    flips = [(0, 0)]
    for low in range(0, 64, segment_bits):
        own = range(low, low + segment_bits)
        flips += [(1 << i, 1) for i in own if radius >= 1]
        flips += [(1 << i | 1 << j, 2) for i in own for j in range(i + 1, 64) if radius >= 2]
    return F.array(*(F.struct(F.lit(f - (f >> 63 << 64)).cast("long").alias("flip"), F.lit(n).alias("off")) for f, n in flips))


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of fingerprints at most ``max_distance`` bits apart that connect all such pairs.

    Two fingerprints are that close only if some value lies within half the
    distance of both. So each is filed under every value of the small Hamming
    balls around its segments, the rest of it left as it is, and those filed
    under the same value are matches, whose complete distance is verified. Such a
    group has a few dozen members at most, however many near copies there are,
    and is returned as links to its least member rather than as all pairs.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    filed = (prints.select("fingerprint", F.explode(_ball(far)).alias("f"))
             .select(F.col("fingerprint").bitwiseXOR(F.col("f.flip")).alias("under"), "fingerprint", F.col("f.off").alias("off")))
    groups = filed.groupBy("under").agg(F.collect_list("fingerprint").alias("members"),
                                        F.min(F.when(F.col("off") <= near, F.col("fingerprint"))).alias("a"))
    pairs = groups.where((F.size("members") > 1) & F.col("a").isNotNull()).select("a", F.explode("members").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b): the least node that can be reached.

    Every round each node takes the least root among its neighbours' and then its
    root's root, until nothing changes. Rounds are stored, so their plans stay small
    and a lost executor costs no earlier round.
    """
    both = stored(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                   .select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        seen = (both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
                .join(roots, F.col("a") == roots.node).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root")))
        seen = stored(seen)
        above = seen.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        following = stored(seen.join(above, "root").select("node", "was", F.least("root", "higher").alias("root")))
        changed = following.where("root != was").limit(1).count()
        roots = following.select("node", "root")
        if not changed:
            return roots


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    Documents whose SimHash fingerprints differ in at most ``max_distance`` bits (0
    to 4) are linked; component_id is the least key that links lead to, its own
    included. Copies share a fingerprint, so links are sought between distinct
    fingerprints only. Texts without words have fingerprint 0 and are linked like
    any other. Repeated rows come back as often as they occur; a null key gets its
    component but never names one unless all its members are null.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0 to 4")
    found = stored(fingerprints(docs, key, shingle))
    classes = stored(found.groupBy("fingerprint").agg(F.min(key).alias("least")))
    roots = components(links(classes, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = stored(classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    ids = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")))
    named = stored(rooted.join(ids, "root").select("fingerprint", "component_id"))
    return found.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(corpus(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
