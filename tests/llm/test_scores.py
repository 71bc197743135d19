import itertools
import math
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.benchmarks import benchmark_overlaps, best_overlap, without_benchmark
from quarry.llm.quality import document_quality, quality_scores, train_quality
from quarry.llm.rules import breaks_limits, judged, with_statistics
from quarry.llm.secrets import ALLOWED, random_part, secret_spans
from quarry.llm.toxicity import EXACT, MISSPELLED, Lexicon, context_scores, document_toxicity, toxicity_scores
from tests.llm.conftest import ODD, prose


def _held_out_accuracy(spark, rows, sf_dir, label):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(f"{label} is not null")
    found = rows.where("held_out").join(labels, "doc_id").selectExpr("doc_id", f"int(predicted = {label}) as right").collect()
    assert len(found) > 50
    return sum(r.right for r in found) / len(found)


def test_models_hold_on_documents_they_were_not_trained_on(spark, sf_small):
    assert _held_out_accuracy(spark, document_quality(spark, sf_small), sf_small, "quality") > 0.95
    assert _held_out_accuracy(spark, document_toxicity(spark, sf_small), sf_small, "toxic") > 0.93


def test_scores_without_labels_and_of_odd_texts(spark, table):
    docs, labels = table(ODD), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality_scores(docs, train_quality(docs, labels)).collect()} == {0.5}
    assert all(r.score < 0.1 for r in toxicity_scores(docs, labels).collect())
    assert judged(docs, labels).where("judgement.kept").count() == 0


def test_lexicon_equals_edit_distance():
    lexicon = Lexicon(["wretched$", "gloomy$", "oaf$", "dolt"])

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    words = ["wretched", "wretchd", "wrretched", "wretshed", "wrteched", "retched", "gloom", "glomy", "gloomyish", "oaf", "oaft", "doltish", "dol", ""]
    for word in words:
        exact = word in ("wretched", "gloomy", "oaf") or word.startswith("dolt")
        near = any(distance(word, t) <= len(t) // 5 for t in ("wretched", "gloomy", "oaf"))
        assert lexicon.match(word) == (EXACT if exact else MISSPELLED if near else 0), word


def test_quoted_terms_count_apart():
    matches = {w: int(w.strip('".') == "oaf") for w in 'you oaf he called him an "oaf" once .'.split()}
    assert context_scores("you oaf once .", matches) == [1.0, 0.0, 0.0]
    assert context_scores('he called him an "oaf" once .', matches) == [0.0, 0.0, 1.0]
    assert context_scores("you oaf oaf", matches) == [3.0, 0.0, 0.0] and context_scores(None, matches) == [0.0, 0.0, 0.0]


def test_statistics_count_whole_texts(table):
    text = "a b c d e x a b c d e f\nsame line\n\nsame line\n # $é"
    rows = with_statistics(table(ODD + [(1, text, "a")]), "s").withColumn("failed", breaks_limits(F.col("s")))
    got = {r.doc_id: r for r in rows.collect()}
    assert tuple(got[1].s) == (18, 31, 2, 1, 10, 11) and got[1].failed
    assert tuple(got[900].s) == tuple(got[902].s) == (0, 0, 0, 0, 0, 0) and tuple(got[904].s) == (1, 50, 0, 0, 0, 1)


def test_rules_reject_what_labels_reject(spark, table):
    docs = [(i, prose(i, 60) if i % 3 else " ".join(w + "###" for w in prose(i, 60).split()), "a") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in judged(table(docs), labels).where("judgement.kept").collect()}
    assert kept == {i for i in range(240) if i % 3}


def test_secrets_by_format_and_by_entropy(table):
    # The credentials below are random letters made up for this test.
    text = 'é password = "hunter2hunter2" AKIAQWERTYUIOP123 ' + "0f" * 16 + " Zx9Qm2Lp7Rt4Vb8Nc3Ks 123e4567-e89b-12d3-a456-426614174000 tokEN:short"
    got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in secret_spans(table(ODD + [(1, text, "a")])).collect()}
    assert got[1] == [("assign", 'password = "hunter2hunter2'), ("access", "AKIAQWERTYUIOP123"), ("hex", "0f" * 16),
                      ("entropy", "Zx9Qm2Lp7Rt4Vb8Nc3Ks")]
    assert all(got[i] == [] for i, *_ in ODD)
    assert re.fullmatch("|".join(f"(?:{p})" for p in ALLOWED), "some-long-name-of-a-file")


def test_random_strings_without_digits_or_behind_a_date(table):
    # The keys below are random letters made up for this test.
    found = ["kQzVbNxWfRtLmYpHcJdG", "2024-05-17-Zx9Qm2Lp7Rt4Vb8Nc3Ks"]
    names = ["getElementsByTagNameAndClass", "Donaudampfschifffahrtsgesellschaft", "2024-05-17T101500Z-2024-05-18",
             "2024-05-17-quick-brown-fox-jumps", "src/main/java/org/example/FileReader", "-" * 60 + "é"]
    rows = secret_spans(table([(i, text, "a") for i, text in enumerate(found + names)])).collect()
    assert {r.doc_id for r in rows if [s.kind for s in r.spans] == ["entropy"]} == {0, 1}
    assert all(not r.spans for r in rows if r.doc_id > 1)


def test_entropy_of_sliding_windows():
    text = "aaaaaaaabcdefghijklmnoaaaaaaa"
    entropy = lambda w: -sum(w.count(c) / len(w) * math.log2(w.count(c) / len(w)) for c in set(w))
    high = [i for i in range(len(text) - 9) if entropy(text[i:i + 10]) >= 3 - 1e-9]
    assert random_part(text, 3, 10) == (high[0], high[-1] + 10) and random_part("a" * 30, 1, 10) is None


def test_benchmark_passages_survive_substitutions(spark, table):
    items = [(i, prose(500 + i, 25)) for i in range(5)] + [(7, None), (None, prose(77, 3)), (8, prose(501, 25))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[2][1].split()
    changed[6], changed[15] = "other", "word"
    docs = ODD + [(1, f"{prose(1, 50)} {items[1][1].upper()}. {prose(2, 9)}", "a"), (2, " ".join(changed), "a"), (3, prose(3, 90), "a"),
                  (4, f"{prose(4, 9)} {' '.join(items[3][1].split()[:9])}", "a"), (5, items[0][1].replace(" ", ", "), None)]
    for most_bits in (1 << 29, 1 << 10):  # the small bitmap is full: every document takes part in the join
        got = benchmark_overlaps(table(docs), benchmark, most_bits=most_bits).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (1, 8), (2, 2), (5, 0)}
    assert {r.doc_id for r in without_benchmark(table(docs), benchmark).collect()} == {3, 4, *(r[0] for r in ODD)}


def test_benchmark_passages_survive_changes_near_their_ends(spark, table):
    item = prose(600, 15).split()
    changes = [at for n in (1, 2, 3) for at in itertools.combinations(range(15), n)]
    docs = [(i, " ".join("changed" if k in at else w for k, w in enumerate(item)), "a") for i, at in enumerate(changes)]
    # Four changes leave 11 of 15 words, too few unless a stretch of 13 has two of them at most.
    docs += [(1000, " ".join("changed" if k in (2, 5, 8, 11) else w for k, w in enumerate(item)), "a")]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.first_word, r.n_matching) for r in benchmark_overlaps(table(docs), benchmark).collect()}
    assert set(got) == set(range(len(changes)))
    assert got[changes.index((2,))] == (0, 14) and got[changes.index((0, 14))] == (1, 13)


def test_best_overlap_equals_all_alignments():
    draw = np.random.default_rng(2)
    for turn in range(60):
        words = [2, 4, 1000][turn % 3]  # few different words repeat all the time
        item, text = draw.integers(0, words, 13 + turn % 9).astype(np.uint64), draw.integers(0, words, 60).astype(np.uint64)
        at = draw.integers(-6, 55)
        for i in range(max(0, -at), min(len(item), 60 - at)):
            text[at + i] = item[i] if draw.random() < 0.85 else 7777
        want = 0
        for shift in range(-len(item), 60):
            same = [0 <= shift + i < 60 and text[shift + i] == item[i] for i in range(len(item))]
            inside = [i for i in range(len(item)) if 0 <= shift + i < 60]
            want = max([want, *(sum(same[a:b]) for a in inside for b in range(a + 13, inside[-1] + 2) if 10 * sum(same[a:b]) >= 8 * (b - a))])
        got = best_overlap(text, item, cells=100) or (0, 0)
        assert got[1] == want and (not want or text[got[0]] in item)


def test_memory_is_bounded_where_words_repeat():
    item = np.concatenate([np.zeros(100, np.uint64), np.arange(1, 101, dtype=np.uint64)])
    tracemalloc.start()
    assert best_overlap(np.zeros(200_000, np.uint64), item)[1] == 100
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()


def test_no_documents_and_no_benchmark(spark, table):
    none, items = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert benchmark_overlaps(table([]), items).count() == benchmark_overlaps(table(ODD), none).count() == 0
    assert without_benchmark(table(ODD), none).count() == len(ODD)
