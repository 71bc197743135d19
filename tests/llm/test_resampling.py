import hashlib
import math
import re
import zlib

from quarry.llm.resampling import benchmark_like_documents, resample_to_target, run_buckets
from tests.llm.conftest import ODD, prose


def _runs(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), sorted(zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2) for i in range(len(words) - n + 1))


def _brute_force(docs, target):
    own, s, t = [(i, *_runs(text)) for i, text in docs], [0] * 10000, [0] * 10000
    for counts, runs in ((s, (b for _, _, r in own for b in r)), (t, (b for text in target for b in _runs(text)[1]))):
        for b in runs:
            counts[b] += 1
    S, T = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((y + 1) * (S + 10000) / ((x + 1) * (T + 10000)))) for x, y in zip(s, t)]
    out = []
    for i, n, runs in own:
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    long = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {id(r): k + 1 for k, r in enumerate(long[:25 * len(long) // 100])}
    return sorted((*r[:4], rank.get(id(r), 0)) for r in out)


def test_equal_to_brute_force(table, spark):
    docs = [*ODD, *((i, f"{prose(i, 15 + i)}-{prose(i % 5, 9).upper()}\tÉa_b  4x", "a") for i in range(60)), (7, prose(7, 30), "b")]
    target = [prose(i, 12) for i in range(5)] + [None, ""]
    got = resample_to_target(table(docs), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted((*r[:4], r.rank or 0) for r in got) == _brute_force([d[:2] for d in docs], target)


def test_documents_like_the_target_are_preferred(table, spark):
    docs = [(i, prose(i % 2 * 1000 + i % 20 // 2, 60), "a") for i in range(400)]
    # Each target word occurs 20 times: documents made of them are e^3 times as likely to be drawn.
    target = spark.createDataFrame([(prose(1000 + i % 10, 60),) for i in range(200)], "text string")
    drawn = [r.doc_id for r in resample_to_target(table(docs), target).collect() if r.rank]
    assert len(drawn) == 100 and sum(i % 2 for i in drawn) > 90


def test_long_texts_are_cut_between_words():
    text = "word, " * 200_000 + prose(3, 2000) + "x" * 1_200_000 + " end"
    n, runs = run_buckets(text, 2, 10000)
    assert (n, sorted(runs.tolist())) == _runs(text)


def test_empty_tables(table, spark):
    assert resample_to_target(table([]), spark.createDataFrame([], "text string")).count() == 0


def test_query_draws_a_quarter(spark, sf_tiny):
    rows = benchmark_like_documents(spark, sf_tiny).collect()
    ranks = sorted(r.rank for r in rows if r.rank)
    assert len(rows) == 200 and ranks == list(range(1, len(ranks) + 1)) and 30 < len(ranks) <= 50
