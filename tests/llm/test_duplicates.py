import collections
import random

import xxhash

from quarry.llm.lines import drop_common_lines
from quarry.llm.near_copies import near_duplicates, simhash
from quarry.llm.passages import drop_repeated_passages
from tests.llm.conftest import ODD, prose


def _without_passages(docs, window):
    words = [(i, (t or "").encode().split()) for i, t, _ in docs]
    seen = collections.Counter(tuple(w[k:k + window]) for _, w in words for k in range(len(w) - window + 1))
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def test_repeated_passages_equal_brute_force(table):
    shared = prose(1, 40)
    docs = ODD + [(i, f"{prose(10 + i, 30)} {shared if i % 2 else prose(50 + i, 9)}\n{prose(90 + i, 20)}", "a") for i in range(8)]
    docs += [(20, "la " * 60, "a"), (21, prose(7, 50), "b"), (21, prose(7, 50), "b"), (22, f"{prose(3, 40)} x {prose(3, 40)}", "b"),
             (23, " ".join(shared.split()[:34]), "b"), (24, prose(5, 3000), "b"), (21, prose(8, 36), None)]
    for window in (35, 5):
        got = sorted(tuple(r) for r in drop_repeated_passages(table(docs), window).collect())
        assert got == _without_passages(docs, window)


def test_common_lines_keep_the_largest_id(table):
    line = "This line stands in many documents, so all but one lose it."
    docs = ODD + [(i, f"{prose(i, 20)}\n \t{line.upper() if i % 2 else line}\r\n{line}", "a") for i in range(6)]
    docs += [(i, f"{prose(99, 12)}\n{prose(i, 3)}", "b") for i in range(10, 14)]  # four documents only
    got = {r.doc_id: r for r in drop_common_lines(table(docs)).collect()}
    assert [got[i].n_dropped for i in range(6)] == [2, 2, 2, 2, 2, 0]
    assert got[3].kept_text == prose(3, 20) and got[5].kept_text == docs[len(ODD) + 5][1]
    assert all(got[i].n_dropped == 0 for i in (*range(10, 14), *(r[0] for r in ODD)))
    assert (got[900].n_lines, got[900].kept_text, got[902].n_lines) == (1, "", 2)


def test_near_duplicates_equal_brute_force(table):
    draw, docs = random.Random(4), list(ODD)
    for i in range(60):
        words = prose(i // 6, 150).split()
        words[draw.randrange(150)] = "changed"
        docs.append((i, " ".join(words), "a"))
    docs.append((5, docs[-1][1].upper(), "a"))
    prints = [simhash(t, 3) for _, t, _ in docs]
    group = [{j for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2} for a in prints]
    for _ in docs:
        group = [set().union(*(group[j] for j in own)) for own in group]
    want = sorted((docs[i][0], min(docs[j][0] for j in own)) for i, own in enumerate(group))
    got = near_duplicates(table(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == want
    assert len({w[1] for w in want}) < len(docs)


def test_simhash_counts_votes_of_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d a")]
    assert simhash(" A b\tC d a", 3) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert simhash("A b", 3) == xxhash.xxh64_intdigest("a b", 42) and simhash(None, 3) == simhash(" ", 3) == 0


def test_empty_tables(table):
    none = table([])
    assert drop_repeated_passages(none).count() == drop_common_lines(none).count() == near_duplicates(none).count() == 0
