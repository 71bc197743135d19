import collections
import hashlib
import os

import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.alignment import align_tokenizers, tokenizer_alignment
from tests.llm.conftest import ODD, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def _brute_force(docs):
    """Whole texts encoded at once, and every pair of tokens compared."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(x): x for x in signs} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in signs)}

    def spans(tokens):
        ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
        return [(e - len(t), e) for t, e in zip(tokens, ends)]

    rows, count = [], collections.Counter()
    for doc_id, text, _ in docs:
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        xb = [bytes(signs[c] for c in a.id_to_token(i)) for i in x]
        yb = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in y for p in [b.id_to_piece(i)]]
        if not text or b"".join(xb) != (" " + text).encode() or b"".join(yb) != (" " + text).encode():
            rows.append((doc_id, 0, 0, 0, "", []))
            continue
        xs, ys = spans(xb), spans(yb)
        links = [(i, j) for i, (s, e) in zip(x, xs) for j, (t, f) in zip(y, ys) if max(s, t) < min(e, f)]
        cuts = sorted({e for _, e in xs} & {e for _, e in ys})
        groups = ["|".join(",".join(str(i) for i, (s, e) in zip(ids, own) if low <= s and e <= high) for ids, own in ((x, xs), (y, ys)))
                  for low, high in zip([0, *cuts], cuts)]
        count.update(set(links))
        rows.append((doc_id, len(x), len(y), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    top = collections.Counter()
    for (i, _), n in count.items():
        top[i] = max(top[i], n)
    return sorted(((d, na, nb, g, len(links), sum(count[p] == top[p[0]] for p in links), sum(count[p] for p in links), h)
                   for d, na, nb, g, h, links in rows), key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                               "groups_sha256").collect()), key=repr)


def test_equal_to_brute_force(table):
    signs = ["a  b", " x ", "x \n y\n\n  z\r\n;\r q \t w", "<|endoftext|> </s><s> it's", "▁ mark", "naïve 日本語 \U0001f600 x", "  a  b 　c",
             "trailing ", "\x00 a\x1c b", "12345 67,8.9 --- ...", "é ﬁ ​ w"]
    docs = [*ODD, *((i, t, "a") for i, t in enumerate(signs)), *((100 + i, f"{prose(i % 7, 40)}, The end. {prose(i, 5)}", "b") for i in range(30)),
            (3, signs[3], "a"), (None, "no id", "a")]
    want = _brute_force(docs)
    assert _rows(align_tokenizers(table(docs))) == want
    # Many small runs that are merged in several rounds.
    assert _rows(align_tokenizers(table(docs).repartition(5), parts=3, fan_in=2, most_records=50)) == want


def test_long_text_is_aligned_piece_by_piece(table):
    text = prose(1, 300_000)
    (long, short) = align_tokenizers(table([(1, text, "a"), (2, "The end", "a")])).orderBy("doc_id").collect()
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    assert (long.n_a, short.n_a) == (len(a.encode(" " + text, add_special_tokens=False)), 2) and long.n_links >= long.n_groups


def test_empty_table(table):
    assert align_tokenizers(table([])).count() == 0


def test_query_returns_every_document(spark, sf_tiny):
    rows = tokenizer_alignment(spark, sf_tiny).collect()
    assert len(rows) == 200 and all(r.n_best <= r.n_links <= r.count_sum for r in rows)
