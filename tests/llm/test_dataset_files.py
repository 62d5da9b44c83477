"""Token files, dataset proofs and whitening against plain computations on small rows."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens.llm.merkle import FIELDS, dataset_manifest, folded
from sellerlens.llm.storage import new_folder
from sellerlens.llm.token_files import TOKENIZER_FILE, TokenFile, documents_in_files, write_token_files
from sellerlens.llm.whitening import whitened_vectors

DOC = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts: special tokens spelled out, unusual white space, combining marks, very long and empty texts.
TEXTS = ["Two words, don't split İstanbul", None, "", " \t\n", "a<|endoftext|>b ## #", "no break　here ́x é  ",
         "<|ENDOFTEXT|> E.g. A.B,c. ab.\u0301 .,x 42 1999 \U0001f600 naïve \x00", "lorem ipsum " * 40_000, "x" * 70_000, "same", "same"]


def _docs(spark):
    rows = [(i, t, "en", "ab"[i % 2] if i % 3 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    # A NULL id, a repeated id with two texts, and a row that is there twice.
    return [*rows, (None, "lost", None, None, None), (3, "again", "en", "a", 5), rows[0]]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = _docs(spark)
    docs = spark.createDataFrame(rows, DOC).withColumn("path", F.lit("clash")).repartition(3)
    files = write_token_files(docs, path, new_folder(spark), sequence=16)
    found = sorted(documents_in_files(files).collect(), key=lambda r: r["start"])
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    start = 0
    for row, expected in zip(found, order, strict=True):
        ids = [*tokenizer.encode(expected[1] or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (expected[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    # Every sequence has the same length, and the masks count the tokens.
    for row in files.collect():
        file = TokenFile(row["path"])
        masks = [file.at(i)[1] for i in range(-(-row["n_tokens"] // 16))]
        assert sum(m.true_count for m in masks) == row["n_tokens"] and {len(m) for m in masks} == {16}
        assert not file.at(0)[0].to_numpy().flags.owndata


def test_token_files_of_an_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(spark.createDataFrame([], DOC), path, new_folder(spark))
    assert documents_in_files(files).collect() == []


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def _leaf(row: tuple) -> str:
    named = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))
    return _digest(*["-" if named[c] is None else f"{len(str(named[c]).encode())}:{named[c]}" for c in FIELDS])


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_every_document_is_proven_against_the_root(spark, block_levels):
    rows = [*_docs(spark), *[(100 + i, f"text {i}", None, "large", i) for i in range(40)]]
    docs = spark.createDataFrame(rows, DOC).withColumn("root", F.lit("clash")).withColumn("tree", F.lit(1))
    found = dataset_manifest(docs, block_levels=block_levels).withColumn("back", folded(F.col("leaf"), F.col("steps"))).collect()
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        sources.setdefault(row[3], []).append(_leaf(row))
    subroots = {s: _root(leaves) for s, leaves in sources.items()}
    root = _root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted((r["leaf"], r["subroot"]) for r in found) == sorted((leaf, subroots[s]) for s, leaves in sources.items() for leaf in leaves)
    assert {r["root"] for r in found} == {r["back"] for r in found} == {root}


def test_a_single_document_is_its_own_root_and_no_document_has_none(spark):
    one = dataset_manifest(spark.createDataFrame([(1, "a", None, None, None)], DOC)).collect()
    assert [(r["leaf"], r["steps"]) for r in one] == [(one[0]["root"], [])]
    assert dataset_manifest(spark.createDataFrame([], DOC)).collect() == []


def test_whitened_vectors_match_a_decomposition_of_all_rows(spark):
    rng = np.random.default_rng(3)
    # Three free directions in five dimensions, one of them far smaller than the others.
    vectors = (rng.normal(size=(80, 3)) * [50, 9, 0.5]) @ rng.normal(size=(3, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1]), (901, rows[0][1]), (902, None), (903, []), (904, [1.0, None, 1.0, 1.0, 1.0]),
             (905, [float("nan")] * 5), (906, [float("inf")] * 5), (907, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("clash"))
    found = whitened_vectors(table).toPandas()
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in rows if i < 902}
    distinct = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    _, singular, axes = np.linalg.svd(distinct - sums / n)
    values, axes = singular**2 / n, axes.T
    assert set(found["vec_id"]) == set(whole) and set(found["n"]) == {n} and len(found) == 4 * len(whole)
    assert found["identity_error"].max() < 1e-9
    for component, part in found.groupby("component"):
        x = np.array([whole[i] for i in part["vec_id"]])
        expected = (x - sums / n) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected @ part["whitened"].to_numpy())
        assert np.abs(sign * expected - part["whitened"]).max() < 1e-9
        assert np.isclose(part["explained"].iloc[0], values[component - 1] / values.sum(), rtol=1e-9)
        assert [int(d) for d in part["deviation"]] == [sum(int(a) ** 2 for a in n * row - sums) for row in x]


def test_vectors_that_never_vary_have_no_whitened_place(spark):
    rows = [(i, [1.0, 2.0]) for i in range(3)]
    found = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(r["whitened"], r["explained"], r["identity_error"], int(r["deviation"])) for r in found] == [(None, None, None, 0)] * 6
    assert whitened_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")).collect() == []
