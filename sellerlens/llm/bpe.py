"""Byte-level BPE: token ids of whole texts, and the texts back from the ids.

Texts are split into pieces before merging: contractions, runs of letters, of
digits and of other characters, each with at most one space before it, and white
space. No pattern is matched for that. Every character becomes a small class
number, and a finite automaton over the classes marks where pieces begin. Its
steps are functions from state to state, and functions compose associatively,
so many stretches of text are scanned side by side and joined afterwards.
Byte pairs are merged once per distinct piece and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from sellerlens.llm.words import mixed, stretch_hashes

RANK_FILE = "byte_bpe_50k.tiktoken"
# Distinct pieces remembered by one Python worker, and the longest piece kept.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64
# Characters encoded together.
BATCH_CHARS = 1 << 20

# Character classes. The last white-space character before something else is a
# class of its own, as is an apostrophe followed by a contraction's 1 or 2 letters.
# The character between two texts ends whatever came before it.
LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, SHORT, LONG, BREAK = range(9)
# States: between pieces, inside a run of one class, after a joined space, and with 1 or 2 letters of a contraction to go.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, JOINED, ONE_LEFT, TWO_LEFT = range(8)
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_STRETCH = 64


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, for each class and state."""
    step, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (BLANK, IN_BLANKS)):
        step[kind] = run
        begins[kind, run] = False
    begins[[LETTER, NUMBER, OTHER], JOINED] = False
    step[LAST_SPACE], step[LAST_BLANK] = JOINED, FRESH
    # An apostrophe opens a contraction only where a piece begins.
    for kind, state in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        step[kind] = state
        step[kind, [IN_OTHER, JOINED]] = IN_OTHER
        begins[kind, [IN_OTHER, JOINED]] = False
    step[:, ONE_LEFT], step[:, TWO_LEFT] = FRESH, ONE_LEFT
    begins[:, [ONE_LEFT, TWO_LEFT]] = False
    step[BREAK], begins[BREAK] = FRESH, True
    return step, begins


_STEP, _BEGINS = _automaton()
_classes: list[np.ndarray] = []


def _class_table() -> np.ndarray:
    if not _classes:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
        table[_WHITE] = BLANK
        _classes.append(table)
    return _classes[0]


def piece_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Index of the first character of every piece.

    ``points`` are the code points of several texts, each followed by one
    character at the positions ``breaks``, which counts as a piece.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _class_table()[points]
    kinds[breaks] = BREAK
    last = np.flatnonzero((kinds[:-1] == BLANK) & (kinds[1:] != BLANK) & (kinds[1:] != BREAK))
    kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    for at in np.flatnonzero((points == 39) & (kinds == OTHER)):
        after = points[at + 1:at + 3].tobytes().decode("utf-32-le", "replace")
        if after[:1] in ("s", "t", "m", "d"):
            kinds[at] = SHORT
        elif after in ("re", "ve", "ll"):
            kinds[at] = LONG
    # Column k holds stretch k. For every stretch, find what it does to each of the eight states.
    columns = -(-n // _STRETCH)
    steps = np.full(columns * _STRETCH, OTHER, np.uint8)
    steps[:n] = kinds
    steps = np.ascontiguousarray(steps.reshape(columns, _STRETCH).T)
    flat = _STEP.ravel()
    effect = np.repeat(np.arange(8, dtype=np.uint8)[:, None], columns, 1)
    for row in steps:
        effect = flat[row * np.uint8(8) + effect]
    # Prefix scan: afterwards column k holds the effect of stretches 0 to k together.
    reach = 1
    while reach < columns:
        effect[:, reach:] = np.take_along_axis(effect[:, reach:], effect[:, :-reach], 0)
        reach *= 2
    state = np.full(columns, FRESH, np.uint8)
    state[1:] = effect[FRESH, :-1]
    begins, marks = _BEGINS.ravel(), np.empty(steps.shape, bool)
    for k, row in enumerate(steps):
        at = row * np.uint8(8) + state
        marks[k] = begins[at]
        state = flat[at]
    return np.flatnonzero(marks.T.ravel()[:n])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals.

    A heap holds the candidate pairs, so a piece of n bytes takes n log n steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[before[i]:stop])) is not None:
            heapq.heappush(heap, (rank, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairRanks:
    """Rank of the token that two neighbouring tokens form, looked up for many pairs at once.

    A pair's slot comes from a multiplicative hash; pairs whose slot is taken go
    to the next, smaller table.
    """

    NONE = np.int32(2**31 - 1)

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = [(left << 32 | right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        keys, values = np.array([k for k, _ in found], np.uint64), np.array([v for _, v in found], np.int32)
        self.tables = []
        while len(keys):
            bits = max(4, int(np.ceil(np.log2(len(keys)))) + 2)
            slots = self._slots(keys, bits)
            _, first = np.unique(slots, return_index=True)
            held, ranks_held = np.full(1 << bits, 2**64 - 1, np.uint64), np.full(1 << bits, self.NONE, np.int32)
            held[slots[first]], ranks_held[slots[first]] = keys[first], values[first]
            self.tables.append((bits, held, ranks_held))
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        best = np.full(keys.shape, self.NONE, np.int32)
        for bits, held, ranks in self.tables:
            slots = self._slots(keys, bits)
            np.copyto(best, ranks[slots], where=held[slots] == keys)
        return best


def merge_many(pieces: list[bytes], ranks: dict[bytes, int], pairs: PairRanks) -> list[list[int]]:
    """``merge_pairs`` of many short pieces at once: each step merges one pair in every piece that has one left."""
    out: list[list[int]] = [[]] * len(pieces)
    order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    for at in range(0, len(order), 4096):
        rows = np.array(order[at:at + 4096])
        size = np.array([len(pieces[i]) for i in rows])
        width = int(size.max())
        used = np.arange(width) < size[:, None]
        # The filling beyond a piece's end is no token, so it never forms a pair.
        ids = np.full(used.shape, 2**31 - 2, np.int64)
        ids[used] = single[np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8)]
        rank = np.full(used.shape, PairRanks.NONE, np.int32)
        rank[:, :-1] = pairs.of(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = rank.argmin(1)
            line = np.arange(len(rows))
            merged = rank[line, best]
            done = merged == PairRanks.NONE
            if done.any():
                for i, row, n in zip(rows[done], ids[done].tolist(), size[done]):
                    out[i] = row[:n]
                keep = ~done
                rows, size, ids, rank, best, merged = (x[keep] for x in (rows, size, ids, rank, best, merged))
                line = np.arange(len(rows))
                if not len(rows):
                    break
            moved = np.arange(width) > best[:, None]
            ids[:, :-1] = np.where(moved[:, :-1], ids[:, 1:], ids[:, :-1])
            ids[:, -1] = 2**31 - 2
            rank[:, :-1] = np.where(moved[:, :-1], rank[:, 1:], rank[:, :-1])
            rank[:, -1] = PairRanks.NONE
            ids[line, best] = merged
            size -= 1
            after = np.minimum(best + 1, width - 1)
            rank[line, best] = np.where(best + 1 < width, pairs.of(ids[line, best], ids[line, after]), PairRanks.NONE)
            before = np.flatnonzero(best > 0)
            rank[before, best[before] - 1] = pairs.of(ids[before, best[before] - 1], ids[before, best[before]])
    return out


class Encoder:
    """Encodes and decodes texts with one rank table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pairs = PairRanks(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def _ids(self, pieces: list[str]) -> list[tuple[int, ...]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = list(map(self.known.get, pieces))
        missing = [i for i, x in enumerate(ids) if x is None]
        short = []
        for i in missing:
            piece = pieces[i].encode("utf-8")
            if piece in self.ranks:
                ids[i] = (self.ranks[piece],)
            elif len(piece) > REMEMBERED_CHARS:
                ids[i] = tuple(merge_pairs(piece, self.ranks))
            else:
                short.append((i, piece))
        for (i, _), merged in zip(short, merge_many([p for _, p in short], self.ranks, self.pairs)):
            ids[i] = tuple(merged)
        self.known.update((pieces[i], ids[i]) for i in missing if len(pieces[i]) <= REMEMBERED_CHARS)
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids begin and the last one's end."""
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        cuts = np.append(piece_starts(points, breaks), len(points))
        start, end = cuts[:-1], cuts[1:]
        real = np.ones(len(start), bool)
        real[np.searchsorted(start, breaks)] = False
        start, end = start[real], end[real]
        _, first, which = np.unique(stretch_hashes(mixed(points.astype(np.uint64)), start, end),
                                    return_index=True, return_inverse=True)
        distinct = self._ids([joined[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())])
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        flat = np.fromiter(chain.from_iterable(distinct), np.int64, int(sizes.sum()))
        offsets = np.cumsum(sizes) - sizes
        count = sizes[which]
        begin = np.concatenate([[0], np.cumsum(count)])
        ids = flat[np.repeat(offsets[which] - begin[:-1], count) + np.arange(begin[-1])]
        return ids, begin[np.concatenate([[0], np.searchsorted(start, breaks)])]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    if name not in _encoders:
        _encoders[name] = Encoder(read_ranks(SparkFiles.get(name)))
    return _encoders[name]


def _token_lists(encoder: Encoder, texts: list[str]) -> dict[str, pa.Array]:
    ids, bounds = encoder.encode(texts)
    decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    return {"token_ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
            "decoded_sha256": pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string())}


def _digests(encoder: Encoder, texts: list[str]) -> dict[str, pa.Array]:
    ids, bounds = encoder.encode(texts)
    ids = ids.tolist()
    parts = [ids[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    return {
        "n_tokens": pa.array(np.diff(bounds)),
        "ids_sha256": pa.array([hashlib.sha256(" ".join(map(str, p)).encode()).hexdigest() for p in parts], pa.string()),
        "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(p)).hexdigest() for p in parts], pa.string()),
    }


def encode_texts(docs: DataFrame, rank_file: str, digests: bool = False) -> DataFrame:
    """Token ids of every whole text; NULL counts as empty, and empty text has no tokens.

    ``rank_file`` is sent to every executor. The result has ``doc_id``, ``token_ids``
    and ``decoded_sha256``, the SHA-256 of the bytes decoded from the ids, which
    proves the round trip. With ``digests`` it has ``n_tokens`` and the SHA-256 of
    the ids (decimal, joined by spaces) in place of the ids.
    """
    name = os.path.basename(rank_file)
    docs.sparkSession.sparkContext.addFile(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            ids_of, texts, at = batch.column("doc_id"), [], 0
            waiting = 0
            for row, value in enumerate(batch.column("text"), 1):
                texts.append(value.as_py() or "")
                waiting += len(texts[-1])
                if waiting >= BATCH_CHARS or row == len(batch):
                    made = _digests(encoder, texts) if digests else _token_lists(encoder, texts)
                    yield pa.RecordBatch.from_arrays([ids_of.slice(at, len(texts)), *made.values()], names=["doc_id", *made])
                    texts, waiting, at = [], 0, row

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "token_ids array<int>, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id long, {schema}")


def bpe_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the vocabulary's folder defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, RANK_FILE), digests=True)
