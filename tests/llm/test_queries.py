"""Query functions over a folder of tables, with odd rows and a text of several megabytes, against plain Python."""

import collections
import hashlib
import re

import pytest

from quarry.llm.lines import common_line_removal
from quarry.llm.mixing import source_mix
from quarry.llm.near_copies import near_duplicate_groups, simhash
from quarry.llm.passages import repeated_passage_removal
from quarry.llm.rules import quality_rules
from quarry.llm.secrets import secret_scan
from quarry.llm.sharding import shard_assignment
from tests.llm.conftest import ODD, prose

WORD, INK = re.compile(r"[^\x20\x09-\x0D]+"), "\x20\t\n\x0b\x0c\r"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, sf_tiny, tmp_path_factory):
    """(folder, rows): the smallest tables with some rows more; keys and passwords in them are made up."""
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text", "source")
    line = "the same long line that stands in more than five documents"
    more = [(i + 100_000, t, s) for i, t, s in ODD] + [(200_000 + i, f"{prose(i, 9)}\n  {line.upper()}\t\n{line}", "a") for i in range(6)]
    more += [(300_000, "\n".join(prose(i % 900, 12) for i in range(32_000)), "b"),
             (300_001, "Secret: 'abcdEFGH12' api_key=short token = aaaaaaaa.b AKIA" + "Z9" * 8 + " " + "0f" * 20 + " PASSWD=xyzxyzxyz", "b")]
    rows = documents.union(spark.createDataFrame(more, documents.schema))
    rows.write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path, [tuple(r) for r in rows.collect()]


def _sorted(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_common_lines(spark, folder):
    path, rows = folder
    fold = lambda x: "".join(c.lower() if c.isascii() else c for c in x.strip(INK))
    held = collections.defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            held[fold(line)].add(i)
    want = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < 40 or len(held[fold(x)]) < 5 or i == max(held[fold(x)])]
        want.append((i, len(lines), len(lines) - len(kept), _sha("\n".join(kept))))
    assert _sorted(common_line_removal(spark, path), "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(want)


def test_repeated_passages(spark, folder):
    path, rows = folder
    words = [(i, WORD.findall(text or "")) for i, text, _ in rows]
    windows = lambda w: (hash(tuple(w[k:k + 35])) for k in range(len(w) - 34))
    seen = collections.Counter(h for _, w in words for h in windows(w))
    want = []
    for i, w in words:
        gone = {k + j for k, h in enumerate(windows(w)) if seen[h] > 1 for j in range(35)}
        want.append((i, len(w), len(gone), _sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    assert _sorted(repeated_passage_removal(spark, path), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want)


def test_base_secrets(spark, folder):
    path, rows = folder
    named = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = []
    for i, text, _ in rows:
        found = [(m.start(), 0, m.end()) for m in named.finditer(text or "") if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))
        want.append((i, *(sum(k == kind for _, k, _ in found) for kind in range(3)), _sha(spans)))
    assert _sorted(secret_scan(spark, path), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want)


def test_text_statistics_of_the_quality_rules(spark, folder):
    path, rows = folder
    want = []
    for i, text, _ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = collections.Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)})
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
                     len(words) < 10 or 100 * repeated > 20 * len(words)))
    got = quality_rules(spark, path).cache()
    assert _sorted(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want)
    assert not got.where("kept and base_failed").count()


def test_near_duplicate_fingerprints(spark, folder):
    path, rows = folder
    got = near_duplicate_groups(spark, path).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in got) == sorted((i, f"{simhash(t, 3):016x}") for i, t, _ in rows)


def test_mix_meets_its_targets(spark, folder):
    path, rows = folder
    got = source_mix(spark, path).collect()
    size, source = {i: len(WORD.findall(t or "")) for i, t, _ in rows}, {i: s for i, _, s in rows}
    assert {r.doc_id: r["size"] for r in got} == size and all(r.taken <= 3 * r["size"] for r in got)
    taken, target = collections.Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and round(sum(target.values())) == sum(size.values())


def test_shards_have_equal_counts_and_gapless_slots(spark, folder):
    path, rows = folder
    got = shard_assignment(spark, path).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((i, len((t or "").encode()) + 1) for i, t, _ in rows)
    slots = [sorted(r.slot for r in got if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
