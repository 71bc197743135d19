"""Credentials in documents: known formats and strings that look random."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus
from quarry.llm.words import slices

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Character classes, narrowest first: what a candidate consists of, and the bits a character of a window needs.
#: A random window of 20 comes close to 3.5 bits in hex digits and 4.1 bits in letters and digits.
_CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.6), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Runs of letters as words have them. They make up most of a name like getElementsByTagName, but a quarter of random letters.
_WORD_PARTS = re.compile(r"[a-z]{3,}|[A-Z]{5,}")
_WORD = r"([A-Z]+[a-z]*|[a-z]+)"

#: Long strings that are no secrets: UUIDs, dates and times (numbers and words may follow), words joined by signs, numbers,
#: placeholders of one repeated part.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", rf"\d{{4}}-\d\d-\d\d(T\d+Z?)?([+/_=-]+(\d+Z?|{_WORD}))*[+/_=-]*",
           rf"[+/_=-]*({_WORD}[+/_=-]+)*{_WORD}?", r"[\d+/_=-]+", r"(?P<part>.{1,8})(?P=part)+.{0,7}")


def random_part(text: str, least_bits: float, window: int) -> tuple[int, int] | None:
    """The stretch covered by windows whose characters have ``least_bits`` of Shannon entropy each, or None.

    The window moves by one character at a time, and so do the counts: with
    n characters the entropy is log2(n) - sum(c * log2(c)) / n over the counts c.
    """
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, most = 0.0, (math.log2(window) - least_bits) * window
    first = last = None
    for i, char in enumerate(text):
        had = counts.get(char, 0)
        if i >= window:
            out = text[i - window]
            if out != char:
                total += weight[counts[out] - 1] - weight[counts[out]] + weight[had + 1] - weight[had]
                counts[out] -= 1
                counts[char] = had + 1
        else:
            total += weight[had + 1] - weight[had]
            counts[char] = had + 1
        if i >= window - 1 and total <= most:
            first = i - window + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def _is_name(word: str) -> bool:
    """Whether a string without digits consists of words for the greater part."""
    letters = sum(map(str.isalpha, word))
    return not any(map(str.isdigit, word)) and 2 * sum(map(len, _WORD_PARTS.findall(word))) >= letters


def find_secrets(text: str | None, allowed: re.Pattern, window: int = 20) -> list[tuple[int, int, int]]:
    """(start, index of the kind in KINDS, end) of every secret in code points, sorted."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] if "=" in text or ":" in text else []
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        word = m[0]
        if allowed.fullmatch(word) or _is_name(word) or any(a < m.end() and m.start() < b for a, k, b in found if k < 3):
            continue
        least_bits = next(bits for kind, bits in _CLASSES if kind.fullmatch(word))
        if part := random_part(word, least_bits, window):
            found.append((m.start() + part[0], 3, m.start() + part[1]))
    return sorted(found)


def secret_spans(docs: DataFrame, window: int = 20, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Every document with its secrets: doc_id, spans array<struct<kind, start, end>>, by start and kind.

    Kinds: ``assign`` (a password, token or key given a value), ``access`` (cloud
    access key ids), ``hex`` (long digests and keys) and ``entropy``: strings in
    which some window of characters is as mixed as random ones of their character
    class, unless they match ``allowed``, lie in another find or are names: no digits,
    and half of the letters or more in runs as words have them. Letters of one case
    alone always pass as a word. Offsets count code points, end exclusive. Null and empty texts have no spans; repeated rows come
    back as often as they occur; other columns are ignored.
    """
    allow_list = "|".join(f"(?:{pattern})" for pattern in allowed)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allow = re.compile(allow_list)
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t, allow, window)]
                     for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of those spans, and all spans."""
    found = secret_spans(corpus(spark, base_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
