"""Near-duplicate embedding vectors, found by refining a neighbour graph (NN-descent)."""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.near_copies import components
from quarry.llm.tables import corpus, stored


def _usable(vector: str) -> F.Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, dim, copies, vec) with the components as bytes."""
    for batch in batches:
        vectors = batch.column("embedding")
        own, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
        parts = np.split(own, np.cumsum(sizes)[:-1]) if len(sizes) else []
        yield pa.record_batch([batch.column("node"), pa.array(sizes, pa.int32()), batch.column("copies"),
                               pa.array([p.tobytes() for p in parts], pa.binary())], ["node", "dim", "copies", "vec"])


def _units(vectors: pa.Array | list[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one length as rows of length 1 in double precision."""
    own = np.frombuffer(b"".join(vectors if isinstance(vectors, list) else vectors.to_pylist()), kind)
    own = own.reshape(len(vectors), -1).astype(np.float64)
    own /= np.abs(own).max(axis=1, keepdims=True)  # squares of extreme components stay in range
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def _edges(a, b, cosine) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float64())], ["a", "b", "cosine"])


_EDGE = "a long, b long, cosine double"


def _first_neighbours(vectors: DataFrame, kind: str, seeds: range, bits: int, k: int, block: int) -> DataFrame:
    """Nearest vectors inside blocks of similar ones: an order along random directions, cut every ``block`` rows.

    The order goes by the signs of ``bits`` projections and then by one more
    projection, so a group of any size is cut into blocks like everything else.
    """
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims).tolist():
                own = batch.filter(pa.array(dims == dim))
                unit = _units(own.column("vec"), kind)
                for seed in seeds:
                    seen = unit @ np.random.default_rng([seed, dim]).standard_normal((dim, bits + 1))
                    code = (seen[:, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pa.record_batch([pa.array(np.full(len(unit), seed), pa.int32()), own.column("dim"), pa.array(code, pa.int64()),
                                           pa.array(seen[:, bits]), own.column("node"), own.column("vec")],
                                          ["seed", "dim", "code", "place", "node", "vec"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("seed").to_numpy().astype(np.int64) << 32 | batch.column("dim").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in ((x, min(x + block, end)) for start, end in zip(cuts, cuts[1:]) for x in range(start, end, block)):
                if b - a > 1:
                    unit, node = _units(batch.column("vec").slice(a, b - a), kind), batch.column("node").to_numpy()[a:b]
                    cosine = unit @ unit.T
                    np.fill_diagonal(cosine, -2)
                    near = np.argpartition(-cosine, min(k, b - a - 1) - 1, axis=1)[:, :min(k, b - a - 1)]
                    yield _edges(np.repeat(node, near.shape[1]), node[near.ravel()], np.take_along_axis(cosine, near, 1).ravel())

    order = ["seed", "dim", "code", "place"]
    return (vectors.select("node", "dim", "vec").mapInArrow(placed, "seed int, dim int, code long, place double, node long, vec binary")
            .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compared, _EDGE))


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    """The k nearest neighbours in ``edges`` (a, b, cosine, old), stored; ``new`` tells those that no old list held."""
    edges = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("old").alias("old"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return stored(edges.withColumn("rank", rank).where(F.col("rank") <= k).select("a", "b", "cosine", (~F.col("old")).alias("new")))


def _refined(lists: DataFrame, vectors: DataFrame, kind: str, k: int) -> DataFrame:
    """Lists after every vector's neighbours were compared with each other; pairs compared before are left out."""
    full = F.when(F.count("*") >= k, F.min("cosine")).otherwise(-2.0)
    state = lists.groupBy("a").agg(full.alias("least"), F.max("new").alias("active"))
    members = vectors.join(state, F.col("node") == F.col("a")).select(F.col("node").alias("b"), "vec", "least")
    gathered = (lists.join(state.where("active").select("a"), "a", "left_semi").join(members, "b")
                .select("a", "b", "new", "least", "vec").repartition("a").sortWithinPartitions("a"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*rest, batch])
            a = batch.column("a").to_numpy()
            last = int(np.searchsorted(a, a[-1]))  # this list may go on in the next batch
            yield from joined(batch.slice(0, last))
            rest = [batch.slice(last)]
        for batch in rest:
            yield from joined(batch)

    def joined(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not batch.num_rows:
            return
        a, b, new, least = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b", "new", "least"))
        first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        sizes, vectors = np.diff(np.append(first, len(a))), batch.column("vec").to_pylist()
        dims = np.array([len(vectors[i]) for i in first])
        for size, dim in {*zip(sizes.tolist(), dims.tolist())}:  # lists of one length are compared in one product
            rows = first[(sizes == size) & (dims == dim), None] + np.arange(size)
            unit = _units([vectors[i] for i in rows.ravel()], kind).reshape(*rows.shape, -1)
            cosine = unit @ unit.transpose(0, 2, 1)
            better = (cosine > least[rows][:, :, None]) & (new[rows][:, :, None] | new[rows][:, None, :])
            better[:, range(size), range(size)] = False
            at, i, j = np.nonzero(better)
            yield _edges(b[rows[at, i]], b[rows[at, j]], cosine[at, i, j])

    found = gathered.mapInArrow(compared, _EDGE).union(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    return _nearest(found.withColumn("old", F.lit(False)).union(lists.select("a", "b", "cosine", F.lit(True))), k)


def _counted_in_tiles(members: DataFrame, kind: str, threshold: float, tile: int) -> DataFrame:
    """(node, n) of links inside large groups; members has root, size, node, copies and vec.

    A group is cut into tiles, and each pair of tiles is compared in a task that returns counts, not pairs.
    """
    tiles = F.ceil(F.col("size") / tile)
    own = members.withColumns({"tile": F.pmod(F.xxhash64("node"), tiles), "other": F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))})
    own = own.select("root", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "vec")

    def count(table: pa.Table) -> pa.Table:
        here, copies, node = (table.column(c).to_numpy() for c in ("tile", "copies", "node"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        a, b = np.flatnonzero(here == low), np.flatnonzero(here == high)
        unit = _units(table.column("vec").to_pylist(), kind)
        n = np.zeros(len(node), np.int64)
        for part in np.array_split(a, -(-len(a) // 1024) or 1):
            linked = unit[part] @ unit[b].T >= threshold
            if low == high:
                linked[np.arange(len(part)), np.searchsorted(b, part)] = False
            else:
                n[b] += linked.T @ copies[part]
            n[part] += linked @ copies[b]
        return pa.table({"node": node, "n": n})

    return own.groupBy("root", "low", "high").applyInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def _links(lists: DataFrame, vectors: DataFrame, kind: str, threshold: float, k: int, tile: int) -> DataFrame:
    """(node, root, n) of every vector with a link to a different one, from its list or, if lists are full, its whole group."""
    close = lists.where(F.col("cosine") >= threshold)
    linked = stored(close.select("a", "b").union(close.select("b", "a")).distinct())
    roots = components(linked.where("a < b"))
    full = close.groupBy("a").count().where(F.col("count") >= k).select(F.col("a").alias("node"))
    crowded = stored(roots.join(full, "node", "left_semi").select("root").distinct())
    sizes = roots.join(crowded, "root", "left_semi").groupBy("root").agg(F.count("*").alias("size"))
    members = roots.join(sizes, "root").join(vectors, "node").select("root", "size", "node", "copies", "vec")
    own = roots.join(crowded, "root", "left_anti").select(F.col("node").alias("a"))
    listed = (linked.join(own, "a", "left_semi").join(vectors.select(F.col("node").alias("b"), "copies"), "b")
              .groupBy("a").agg(F.sum("copies").alias("n")))
    return stored(roots.join(_counted_in_tiles(members, kind, threshold, tile).union(listed), "node"))


def _recall(vectors: DataFrame, links: DataFrame, kind: str, threshold: float, n: int, sample: int) -> float:
    """Share of the links of about ``sample`` vectors that were found; these are compared with all vectors."""
    chosen = vectors.where(F.pmod(F.xxhash64("node"), F.lit(max(1, n // sample))) == 0)
    queries = chosen.select("node", "dim", "vec").toPandas()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        own = {dim: (q.index.to_numpy(), _units(q.vec.tolist(), kind)) for dim, q in queries.groupby("dim")}
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in set(dims.tolist()) & own.keys():
                part = batch.filter(pa.array(dims == dim))
                at, unit = own[dim]
                total[at] += (unit @ _units(part.column("vec"), kind).T >= threshold) @ part.column("copies").to_numpy()
        yield pa.record_batch([pa.array(queries.node.to_numpy()), pa.array(total)], ["node", "every"])

    every = vectors.mapInArrow(count, "node long, every long").groupBy("node").agg(F.sum("every").alias("every"))
    found = chosen.select("node", "copies").join(every, "node").join(links, "node", "left")
    # Each vector finds itself and its copies, which are no links to search for.
    real = F.greatest(F.col("every") - F.col("copies"), F.lit(0))
    sums = found.agg(F.sum(real).alias("real"), F.sum(F.least(real, F.coalesce("n", F.lit(0)))).alias("found")).first()
    return sums["found"] / sums["real"] if sums["real"] else 1.0


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", threshold: float = 0.9, k: int = 10, orders: int = 6,
                           block: int = 1024, tile: int = 2048, least_recall: float = 0.99, sample: int = 1000) -> DataFrame:
    """(key, n_links, component_id, kept) of every row: which vectors have a cosine of ``threshold`` or more.

    Equal vectors become one node. Each node first gets its ``k`` nearest from a few
    blocks of similar vectors; then the neighbours of each node are compared with each
    other, and closer ones replace farther ones, until no new link appears. A list
    with links only may hold too few: such lists are enlarged to the whole group of
    linked vectors, which is compared tile by tile. The links of about ``sample``
    vectors are counted against all vectors, and while fewer than ``least_recall``
    of them were found, further orders are tried (a warning tells if five times as many don't suffice).

    ``component_id`` is the least key that links lead to, and ``kept`` tells whether it is
    the row's own. Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, and so do vectors of different length. Rows with a
    null key are linked but name no component, and are kept only where no member has a key.
    """
    kind = "f4" if "float" in rows.schema["embedding"].dataType.simpleString() else "f8"
    rows = rows.select(F.col(key), F.when(_usable("embedding"), F.col("embedding")).alias("embedding"))
    nodes = stored(rows.where("embedding is not null").groupBy("embedding").agg(F.count("*").alias("copies"), F.min(key).alias("least"))
                   .withColumn("node", F.monotonically_increasing_id()))
    vectors = stored(nodes.select("node", "copies", "embedding").mapInArrow(_packed, "node long, dim int, copies long, vec binary"))
    n = vectors.count()
    bits, lists = max(0, math.ceil(math.log2(max(1, n) / block))), None
    for turn in range(5):
        seeds = range(turn * orders, (turn + 1) * orders)
        edges = _first_neighbours(vectors, kind, seeds, bits, k, block).withColumn("old", F.lit(False))
        lists = _nearest(edges if lists is None else edges.union(lists.select("a", "b", "cosine", F.lit(True))), k)
        while lists.where(F.col("new") & (F.col("cosine") >= threshold)).limit(1).count():
            lists = _refined(lists, vectors, kind, k)
        links = _links(lists, vectors, kind, threshold, k, tile)
        recall = _recall(vectors, links, kind, threshold, n, sample)
        if recall >= least_recall:
            break
    else:
        warnings.warn(f"near-duplicate vectors: {recall:.1%} of the links of a sample were found", stacklevel=2)

    known = nodes.join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(ids, "root").select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where("embedding is null").select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    found = rows.where("embedding is not null").join(known, "embedding").select(key, "n_links", "component_id")
    return found.union(alone).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicate_vectors(corpus(spark, base_dir, "embeddings"))
