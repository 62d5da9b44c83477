"""Find credentials in text: known shapes, and strings too random to be words.

Three patterns find assignments of passwords and keys, cloud access key ids and
long hexadecimal strings. Beyond those, every long unbroken run of key-like
characters is scanned with a sliding window: the window's characters are counted
incrementally for each alphabet (hexadecimal, letters and digits, base64), and a
run whose Shannon entropy comes close to what random characters of its alphabet
would have is reported, unless an allow-list entry explains it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Letter case is ignored for the names only, and only for ASCII letters.
_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "entropy")
MIN_VALUE = 8

WINDOW = 20
# Alphabets from narrow to wide, and the entropy in bits per character that a
# window of 20 needs: random windows reach it almost always, words hardly ever.
ALPHABETS = (
    (frozenset(b"0123456789abcdefABCDEF"), 2.9),
    (frozenset(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), 3.7),
    (frozenset(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"), 3.7),
)
# Random-looking strings that are not secrets: UUIDs, checksums named as such, runs of the alphabet, paths and hyphenated words.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(sha\d+|md5)[-=_].*",
    r".*(0123456789|abcdefghij|ABCDEFGHIJ).*",
    # Letters and separators, unless a part is too long for a word or changes its letter case as no word or joined name does.
    r"(?!.*(?:[a-z]{20}|[A-Z]{20}|[A-Z]{2}[a-z]|[a-z][A-Z](?![a-z]{2})))[A-Za-z/_=+-]+",
    r"[0-9/_=+-]+",
)

# One more than a window holds, because a character enters before the oldest leaves.
_SURPRISE = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]


def highest_entropy(run: bytes, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits per character, of any window of ``run``.

    With counts c of a window of n characters the entropy is
    log2 n - sum(c log2 c) / n, so each step changes two terms of the sum.
    """
    counts = [0] * 256
    total = best = 0.0
    for i, c in enumerate(run):
        total += _SURPRISE[counts[c] + 1] - _SURPRISE[counts[c]]
        counts[c] += 1
        if i >= window:
            old = run[i - window]
            total += _SURPRISE[counts[old] - 1] - _SURPRISE[counts[old]]
            counts[old] -= 1
        if i >= window - 1:
            best = max(best, math.log2(window) - total / window)
    return best


def _random_looking(run: bytes, allowed: re.Pattern[bytes]) -> bool:
    if allowed.fullmatch(run):
        return False
    used = frozenset(run)
    for alphabet, least in ALPHABETS:
        if used <= alphabet:
            return highest_entropy(run) >= least
    return False


def _spans(text: bytes, allowed: re.Pattern[bytes]) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes, in order of start and kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base = sorted(found)
    starts, reach = [s for s, _, _ in base], list(accumulate((e for _, _, e in base), max))
    for m in _CANDIDATE.finditer(text):
        # A run that a known shape already covers is not reported twice: of the shapes that begin before its end, one ends after its start.
        before = bisect_left(starts, m.end())
        if not (before and reach[before - 1] > m.start()) and _random_looking(m[0], allowed):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Turn byte offsets into character offsets, decoding each stretch of the text once."""
    at = {0: 0}
    last = 0
    for offset in sorted({o for s, _, e in spans for o in (s, e)}):
        at[offset] = at[last] + len(text[last:offset].decode("utf-8", "replace"))
        last = offset
    return [(at[s], kind, at[e]) for s, kind, e in spans]


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """One row per document with ``spans``: kind, start and end (exclusive) in code points.

    Spans are in order of start, then of kind as listed in ``KINDS``. Text that
    is NULL or empty has none. ``allowed`` holds patterns for whole runs that the
    entropy scan must not report; the known shapes are always reported.
    """
    pattern = "|".join(f"(?:{a})" for a in allowed) or r"(?!)"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = re.compile(pattern.encode())
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for value in batch.column("text").cast(pa.large_binary()):
                text = value.as_py() or b""
                rows.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in _code_points(text, _spans(text, known))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the known shapes, a digest of their spans, and all spans, for every document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("spans", lambda s: s.kind != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
