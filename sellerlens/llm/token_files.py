"""Token ids as files of equal-length sequences that can be read in place.

The documents' ids follow one another in order of ``doc_id``, each document closed
by an end token, and are cut into sequences of one length. A file holds part of
that stream in Arrow's file format: record batches with a fixed-size list of ids
and one of mask bits per sequence (unset for the filling at the end of the file).
Sequence i of a mapped file is a view of its bytes, nothing is copied or parsed.
Ids take two bytes each where the vocabulary allows it. Beside each file lies a list of its documents in the same format.

Words are encoded once per distinct word and remembered. That gives the ids of
the whole text for tokenizers that ignore letter case and never join characters
across white space, or a letter and the comma or full stop after it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerlens.llm.storage import new_folder, stored
from sellerlens.llm.words import Texts, text_chunks, words_of

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN = 2
SEQUENCE = 2048
# Sequences per record batch, and text per file.
BATCH_SEQUENCES, FILE_BYTES = 512, 64 << 20
# Distinct words remembered by one Python worker, and text encoded at once: what is remembered is copied each time.
REMEMBERED, CHUNK_BYTES = 2_000_000, 2 << 20

_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])


class WordEncoder:
    """Encodes texts word by word with a tokenizer that ignores case and keeps words apart.

    Ids are found by a word's hash: ``keys`` are in order, and ``places`` says where
    in ``flat`` the word's ids begin and end.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.type = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places, self.flat = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0, self.type)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = len(self.flat) + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        places = np.column_stack([np.concatenate([[len(self.flat)], ends[:-1]]), ends])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), self.type, int(ends[-1]) - len(self.flat))])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.places = np.insert(self.keys, at, keys[order]), np.insert(self.places, at, places[order], 0)

    def encode(self, texts: Texts, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end``, and how many each text has."""
        data = texts.data.tobytes()
        # Capitals and a comma or full stop after a letter change no other ids, but special tokens are told by their case.
        words = words_of(texts, lower=b"<|" not in data, marks=b".,")
        which, distinct = pd.factorize(words.hash)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != distinct)
        if len(new):
            first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))[new]
            self._learn(distinct[new], [data[a:b].decode("utf-8", "replace") for a, b in zip(words.start[first].tolist(), words.end[first].tolist())])
        # The end token follows each text's words as one more of them.
        flat = np.append(self.flat, self.type(end))
        places = np.vstack([self.places[np.searchsorted(self.keys, distinct)], [[len(flat) - 1, len(flat)]]])
        places = places[np.insert(which, words.bounds[1:], len(distinct))]
        sizes = places[:, 1] - places[:, 0]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.repeat(places[:, 0] - begin[:-1], sizes) + np.arange(begin[-1])]
        return ids, np.diff(begin[words.bounds + np.arange(len(words.bounds))])


_encoders: dict[str, WordEncoder] = {}


def _encoder(name: str) -> WordEncoder:
    """The worker's own encoder, which keeps its words from task to task."""
    if name not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[name] = WordEncoder(Tokenizer.from_file(SparkFiles.get(name)))
    return _encoders[name]


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path there."""
    scheme, colon, rest = path.partition(":")
    if scheme == "file" and colon:
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class TokenWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, folder: str, name: str, sequence: int, kind: type) -> None:
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        self.sequence, self.held, self.waiting = sequence, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        self.files = [system.open_output_stream(f"{root}/{name}.{kind}") for kind in ("tokens", "documents")]
        self.tokens, self.documents = (pa.ipc.new_file(f, s) for f, s in zip(self.files, (self.schema, _DOCUMENTS)))
        self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        first = self.n_tokens + np.cumsum(counts) - counts
        self.documents.write_batch(pa.record_batch([doc_ids, pa.array(first), pa.array(counts)], schema=_DOCUMENTS))
        self.n_tokens += len(ids)
        self.n_documents += len(counts)
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BATCH_SEQUENCES * self.sequence:
            self._write(BATCH_SEQUENCES * self.sequence)

    def _write(self, size: int) -> None:
        """Write all whole pieces of ``size`` ids that wait."""
        ids = np.concatenate(self.held)
        for at in range(0, len(ids) - size + 1, size):
            self._batch(ids[at:at + size], np.ones(size, bool))
        self.held = [ids[len(ids) - len(ids) % size:]]
        self.waiting = len(self.held[0])

    def _batch(self, ids: np.ndarray, mask: np.ndarray) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence) for x in (ids, mask)]
        self.tokens.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            filling = -self.waiting % self.sequence
            self._batch(np.pad(np.concatenate(self.held), (0, filling)), np.pad(np.ones(self.waiting, bool), (0, filling)))
        for part in (self.tokens, self.documents, *self.files):
            part.close()


class TokenFile:
    """A token file opened for random access; its sequences and masks are views of the file's bytes."""

    def __init__(self, path: str) -> None:
        system, root = _opened(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.readers = [pa.ipc.open_file(pa.memory_map(f"{root}.{kind}") if local else system.open_input_file(f"{root}.{kind}"))
                        for kind in ("tokens", "documents")]
        self.sequence = self.readers[0].schema.field("ids").type.list_size
        self.batch_number, self.batch = -1, None

    def _column(self, number: int, name: str) -> pa.Array:
        if number != self.batch_number:
            self.batch_number, self.batch = number, self.readers[0].get_batch(number)
        return self.batch.column(name).flatten()

    def at(self, i: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of sequence ``i``."""
        number, row = divmod(i, BATCH_SEQUENCES)
        return tuple(self._column(number, name).slice(row * self.sequence, self.sequence) for name in ("ids", "mask"))

    def ids(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Views of the ids from ``start`` to ``end`` of the file's stream, one per record batch."""
        size = BATCH_SEQUENCES * self.sequence
        while start < end:
            number, at = divmod(start, size)
            part = self._column(number, "ids").slice(at, end - start).to_numpy()
            yield part
            start += len(part)

    def documents(self) -> Iterator[pa.RecordBatch]:
        """``doc_id``, ``first`` (place of its first id in the file) and ``n_tokens``, in order."""
        return map(self.readers[1].get_batch, range(self.readers[1].num_record_batches))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, sequence: int = SEQUENCE, end: int = END_TOKEN) -> DataFrame:
    """Encode every whole text and write the ids in order of ``doc_id``; returns one row per file.

    A row has ``place`` (the file's place in the stream), ``path``, ``n_documents``
    and ``n_tokens``. NULL counts as empty, and an empty text is only its end token.
    Documents with a NULL id come first; those that share an id are in order of
    their texts. A task that runs again writes another file, and only files in the
    result count. Other columns aren't read.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(-(-size // FILE_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(name), None
        path = uuid.uuid4().hex
        for batch in batches:
            for texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                writer = writer or TokenWriter(folder, path, sequence, encoder.type)
                writer.add(batch.column("doc_id").slice(texts.first, len(texts)), *encoder.encode(texts, end))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"place": [TaskContext.get().partitionId()], "path": [f"{folder}/{path}"],
                                              "n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]})

    return stored(ordered.mapInArrow(write, "place long, path string, n_documents long, n_tokens long"))


def documents_in_files(files: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document.

    ``start`` counts the ids of all documents before it, and the checksum covers
    the document's ids as little-endian unsigned 32-bit integers. ``files`` is what
    ``write_token_files`` returns.
    """
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((row["path"], row["start"]) for batch in batches for row in batch.to_pylist()):
            file = TokenFile(path)
            for found in file.documents():
                first, count = (found.column(c).to_numpy() for c in ("first", "n_tokens"))
                sums = np.zeros(len(found), np.int64)
                for row, (a, n) in enumerate(zip(first.tolist(), count.tolist())):
                    for part in file.ids(a, a + n):
                        sums[row] = zlib.crc32(part.astype("<u4"), int(sums[row]))
                yield pa.RecordBatch.from_arrays([found.column("doc_id"), pa.array(first + start), found.column("n_tokens"), pa.array(sums)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(files.count(), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents and report what the files hold; the vocabulary's folder defaults to ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return documents_in_files(write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, new_folder(spark)))
