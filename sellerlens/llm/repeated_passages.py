"""Remove passages of 50 or more words that an earlier document already has.

Every document is cut into non-overlapping blocks of 25 words, and the blocks'
hashes form an index. Any passage of 50 words holds at least one whole block of
the document it lies in, so probing the index with every rolling 25-word window
finds every repeated passage. Around each hit, the 50-word windows that contain
it are compared across documents; consecutive matches extend to the whole
repeat, and its words are removed from all but the document with the smallest id.

Documents are handled in packs of a few megabytes. A pack names each hash once,
however many of its documents hold it, and gets one answer from each part of the
index. So a passage that fills a third of the corpus costs a part one entry per
pack, and no answer goes to single documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.words import Texts, Words, text_chunks, word_windows, words_of

WINDOW = 50
BLOCK = WINDOW // 2
# Text per pack of documents, and text whose windows one part of the index holds.
PACK_BYTES, PART_BYTES = 8 << 20, 16 << 20

_NO_ID = np.iinfo(np.int64).max


def _in_order(pack: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a pack by id, and the ids; documents without one come last."""
    pack = pack.sort_by("doc_id").combine_chunks()
    return pack, pack.column("doc_id").fill_null(_NO_ID).to_numpy()


def _texts(pack: pa.Table) -> Iterator[tuple[Texts, Words]]:
    for texts in text_chunks(pack.column("text").cast(pa.large_string()).combine_chunks()):
        yield texts, words_of(texts)


def _rows(texts: Texts, words: Words, first: np.ndarray) -> np.ndarray:
    """The pack's row in which each of the words ``first`` lies."""
    return texts.first + np.repeat(np.arange(len(texts)), words.counts())[first]


def _distinct(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest and largest document of each, and the place of every hash among them; ``docs`` ascend."""
    order = np.argsort(hashes, kind="stable")
    begins = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    start = np.flatnonzero(begins)
    place = np.empty(len(hashes), np.int64)
    place[order] = np.cumsum(begins) - 1
    by_hash = docs[order]
    return hashes[order[start]], by_hash[start], by_hash[np.append(start[1:], len(order)) - 1] if len(start) else by_hash, place


def _dealt(pack: int, hashes: np.ndarray, parts: int, *columns: np.ndarray) -> pa.Table:
    """Entries of a pack, packed into one row per part of the hash space."""
    part = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    return pa.table({"part": pa.array(part[cuts[:-1]]), "pack": pa.array([pack] * len(spans), pa.int64()),
                     **{f"c{i}": pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for i, c in enumerate(columns)}})


def _gathered(rows: pa.Table, *types: type) -> tuple[np.ndarray, ...]:
    """Each entry's row, and the entries of all rows."""
    columns = [[np.frombuffer(value, kind) for value in rows.column(f"c{i}").to_pylist()] for i, kind in enumerate(types)]
    row = np.repeat(np.arange(len(rows)), [len(c) for c in columns[0]])
    return row, *[np.concatenate(c) if c else np.zeros(0, kind) for c, kind in zip(columns, types)]


def _answers(rows: pa.Table, row: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """One row for each pack with the ``hashes`` that are for it; ``row`` ascends."""
    cuts = np.searchsorted(row, np.arange(len(rows) + 1)).tolist()
    return pa.table({"pack": rows.column("pack"), "c0": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


def _contains(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each of ``wanted`` is among the sorted ``values``."""
    if not len(values):
        return np.zeros(len(wanted), bool)
    return values[np.minimum(np.searchsorted(values, wanted), len(values) - 1)] == wanted


def _around(at: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Mark ``before`` positions before to ``after`` positions after each of ``at``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after + 1, size), -1)
    return np.cumsum(change)[:size] > 0


def _rolling(pack: pa.Table, parts: int) -> pa.Table:
    """Every 25-word window of a pack, with bit 1 for those that are blocks and bit 2 for those in several documents."""
    number = pack.column("pack")[0].as_py()
    pack, ids = _in_order(pack)
    found = []
    for texts, words in _texts(pack):
        first, hashes = word_windows(words, BLOCK)
        row = _rows(texts, words, first)
        found.append((hashes, ids[row], (first - words.bounds[row - texts.first]) % BLOCK == 0))
    hashes, docs, block = (np.concatenate(x) for x in zip(*found))
    values, low, high, place = _distinct(hashes, docs)
    flags = (low < high).astype(np.uint8) * 2
    flags[place[block]] |= 1
    return _dealt(number, values, parts, values.astype(np.uint32), flags)


def _shared_blocks(rows: pa.Table) -> pa.Table:
    """Of one part of the index: the windows that equal a block and occur in two or more documents."""
    row, hashes, flags = _gathered(rows, np.uint32, np.uint8)
    values, place, packs = np.unique(hashes, return_inverse=True, return_counts=True)
    indexed, several = np.zeros(len(values), bool), packs > 1
    indexed[place[flags & 1 > 0]] = True
    several[place[flags & 2 > 0]] = True
    shared = (indexed & several)[place]
    return _answers(rows, row[shared], hashes[shared])


def _near_hits(pack: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    """The 50-word windows of a pack that hold a shared block, with the smallest document of each."""
    if not len(pack) or not len(answers):
        return _dealt(0, np.zeros(0, np.uint64), parts, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    number = pack.column("pack")[0].as_py()
    pack, ids = _in_order(pack)
    shared, found = np.unique(_gathered(answers, np.uint32)[1]), []
    for texts, words in _texts(pack):
        first, hashes = word_windows(words, BLOCK)
        near = _around(first[_contains(shared, hashes.astype(np.uint32))], WINDOW - BLOCK, 0, len(words.start))
        first, hashes = word_windows(words, WINDOW)
        first, hashes = first[near[first]], hashes[near[first]]
        found.append((hashes, ids[_rows(texts, words, first)]))
    values, low, _, _ = _distinct(*(np.concatenate(x) for x in zip(*found)))
    return _dealt(number, values, parts, values, low)


def _seen_earlier(rows: pa.Table) -> pa.Table:
    """For each pack, its windows that also start in another pack's document with a smaller id than all of its own."""
    row, hashes, docs = _gathered(rows, np.uint64, np.int64)
    values, place = np.unique(hashes, return_inverse=True)
    least = np.full(len(values), _NO_ID)
    np.minimum.at(least, place, docs)
    earlier = least[place] < docs
    return _answers(rows, row[earlier], hashes[earlier])


def _left_over(pack: pa.Table, answers: pa.Table) -> pa.Table:
    """Every document of a pack without the words that an earlier document has."""
    pack, ids = _in_order(pack)
    earlier = np.unique(_gathered(answers, np.uint64)[1])
    chunks = [(texts, words, *word_windows(words, WINDOW)) for texts, words in _texts(pack)]
    n_words, n_removed, kept = [], [], []
    if chunks:
        hashes = np.concatenate([h for _, _, _, h in chunks])
        docs = np.concatenate([ids[_rows(texts, words, first)] for texts, words, first, _ in chunks])
        _, low, _, place = _distinct(hashes, docs)
        later, at = (low[place] < docs) | _contains(earlier, hashes), 0
    for texts, words, first, _ in chunks:
        gone = _around(first[later[at:at + len(first)]], 0, WINDOW - 1, len(words.start))
        at += len(first)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
        n_words.append(words.counts())
        n_removed.append(removed)
        data = texts.data.tobytes()
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if removed[i]:
                left = a + np.flatnonzero(~gone[a:b])
                kept.append(b" ".join(data[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())))
            else:
                kept.append(b" ".join(data[texts.bounds[i]:texts.bounds[i + 1]].split()))
    return pa.table({"doc_id": pack.column("doc_id"), **{name: pa.array(np.concatenate(c) if c else [], pa.int64())
                                                         for name, c in (("n_words", n_words), ("n_removed", n_removed))},
                     "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, pack_bytes: int = PACK_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every document's ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by spaces.

    A window is 50 consecutive words of one document. Every word of a window that
    also starts in a document with a smaller ``doc_id`` is removed; windows are
    judged on the input, not on what is left. NULL and empty texts have no words.
    Rows that share an id take nothing from each other, and those without an id
    come after all others. Other columns aren't read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs, parts = size // pack_bytes + 1, size // part_bytes + 1
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.lit("pack")), F.lit(packs)).alias("pack")).groupBy("pack")

    entries, answer = "part int, pack long, c0 binary, c1 binary", "pack long, c0 binary"
    shared = texts.applyInArrow(lambda pack: _rolling(pack, parts), entries).groupBy("part").applyInArrow(_shared_blocks, answer)
    near = texts.cogroup(shared.groupBy("pack")).applyInArrow(lambda pack, found: _near_hits(pack, found, parts), entries)
    earlier = near.groupBy("part").applyInArrow(_seen_earlier, answer)
    return texts.cogroup(earlier.groupBy("pack")).applyInArrow(_left_over, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its words, how many are removed, and a digest of the words kept."""
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
