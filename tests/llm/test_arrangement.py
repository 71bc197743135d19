from collections import Counter

import corpus_pipeline
from quarry.llm.mixing import mix, source_targets
from quarry.llm.order import running_total
from quarry.llm.sharding import assign_shards
from pyspark.sql import functions as F
from tests.llm.conftest import ODD, prose


def test_running_total_over_many_ranges(spark):
    rows = [(i, "hot" if i % 3 else "cold", (i * 37 % 101) / 101, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "row long, g string, place double, v long")
    got = {r.row: r for r in running_total(df, ["g"], "place", ["row"], F.col("v"), rows_per_bucket=20).collect()}
    for i, g, place, v in rows:
        own = [r for r in rows if r[1] == g]
        assert got[i].before == sum(r[3] for r in own if (r[2], r[0]) < (place, i)) and got[i].total == sum(r[3] for r in own)


def test_mix_meets_targets_with_bounded_repeats(spark):
    sizes = [(i, "=abc"[1 + i % 3] if i % 7 else "", 0 if i == 5 else 10 + i * 13 % 90) for i in range(400)] + [(400, "rare", 5)]
    docs = spark.createDataFrame(sizes, "row long, key string, size long").selectExpr("*", "row as doc_id")
    targets = {r.key: r for r in source_targets(docs).collect()}
    assert abs(sum(t.target for t in targets.values()) - sum(s for *_, s in sizes)) < 1e-6
    assert targets["rare"].target == 15 and all(t.target <= 3 * t.source_size for t in targets.values())
    free = {k: t.target for k, t in targets.items() if k != "rare"}  # in order: a, b, c, rare, null: weights 1, 2, 3, 1, 2
    assert [round(free[k] / free["a"], 6) for k in ("a", "b", "c", "")] == [1, 2, 3, 2]
    pieces = mix(docs, source_targets(docs), block=64).collect()
    of, taken, by_row = {r: k for r, k, _ in sizes}, Counter(), Counter()
    for p in pieces:
        taken[of[p.row]] += p.n_words
        by_row[p.row] += p.n_words
    assert all(abs(taken[k] - t.target) <= 0.5 for k, t in targets.items())
    assert all(by_row[r] <= 3 * s for r, _, s in sizes)
    half = Counter()
    for p in pieces:
        half[of[p.row]] += p.n_words * (p.slot < len({q.slot for q in pieces}) / 2)
    assert all(abs(half[k] - t.target / 2) < 64 * 4 for k, t in targets.items())


def test_reruns_agree_however_rows_are_split(spark, table):
    docs = table([(i, prose(i, 20), "ab"[i % 3 > 0]) for i in range(90)])
    for stage in (corpus_pipeline.mix_sources, corpus_pipeline.shard):
        one, other = (sorted(map(tuple, stage(spark, docs.repartition(n, "text"), "").collect())) for n in (1, 5))
        assert one == other


def test_shards_are_equal_and_mixed(spark):
    rows = [(i, None if i % 10 == 0 else "big" if i % 2 else "small") for i in range(1001)]
    got = assign_shards(spark.createDataFrame(rows, "row long, source string").selectExpr("*", "row as doc_id"), shards=7).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(own == list(range(len(own))) and len(own) == 143 for own in slots.values())
    of = dict(rows)
    shares = Counter((of[r.row], r.shard) for r in got)
    for source, n in Counter(of.values()).items():
        assert all(abs(shares[source, s] - n / 7) <= 2 for s in range(7))


def test_sources_of_one_row_reach_every_shard(spark):
    rows = [(i, f"site {i}" if i % 3 == 0 else "big") for i in range(1200)]
    got = assign_shards(spark.createDataFrame(rows, "row long, source string").selectExpr("*", "row as doc_id"), shards=8).collect()
    single = Counter(r.shard for r in got if r.row % 3 == 0)
    assert all(25 <= single[s] <= 75 for s in range(8)) and set(Counter(r.shard for r in got).values()) == {150}


def test_pipeline_keeps_clean_documents_and_columns(spark, table, sf_tiny):
    docs = table(ODD + [(i, prose(i, 80), "ab"[i % 2]) for i in range(40)] + [(50, prose(3, 80), "a")])
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf_tiny)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} >= set(range(40)) - ({3} if name == "near duplicates" else set())
    mixed = corpus_pipeline.mix_sources(spark, docs, sf_tiny)
    assert mixed.columns == docs.columns and mixed.count() > 30
    shards = corpus_pipeline.shard(spark, docs, sf_tiny)
    assert shards.count() == docs.count() and set(shards.columns) == {*docs.columns, "slot"}
    assert corpus_pipeline.shard(spark, table([]), sf_tiny).count() == corpus_pipeline.mix_sources(spark, table([]), sf_tiny).count() == 0
