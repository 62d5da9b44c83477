"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from sellerlens.llm.storage import stored_tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot int, row string"


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Clean texts, a copy, a shared line, texts too short or empty, and documents without an id."""
    notice = "this line of the notice stands in every one of these texts"
    texts = {i: _text(i) for i in range(40)}
    texts |= {50: texts[3], 51: f"{notice}\n{_text(51)}", 52: f"{notice}\n{_text(52)}", 60: "too short", 61: "", 62: None, None: _text(99)}
    return spark.createDataFrame([(i, t, "en", "ab"[(i or 0) % 2], len(t or ""), 7, "x") for i, t in texts.items()], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_low_quality_goes_and_the_rest_is_unchanged(spark, docs):
    got = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert got.columns == docs.columns
    assert _by_id(got) == {i: r for i, r in _by_id(docs).items() if i not in (60, 61, 62)}


def test_repeated_lines_go_from_later_documents(spark, docs):
    got, before = _by_id(corpus_pipeline.drop_repeated_lines(spark, docs, "")), _by_id(docs)
    assert set(before) - set(got) == {50}
    assert got[51] == before[51] and got[52].text == before[52].text.split("\n")[1] and got[52].n_chars == len(got[52].text)


def test_near_copies_from_80_percent_on_go(spark):
    words = [f"w{i}" for i in range(200)]
    # Each changed word changes five of 196 shingles: four leave a similarity of 0.81.
    texts = [" ".join("new" if i % 30 == 10 and i < 30 * n else w for i, w in enumerate(words)) for n in (0, 4)]
    docs = spark.createDataFrame([*enumerate(texts), (9, texts[0].replace("w", "v")), (None, texts[0])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 9, None}


def test_the_mix_repeats_documents_in_its_own_order(spark):
    docs = spark.createDataFrame([(i, _text(i), "en", "ab"[i % 2], 1, 7, "x") for i in range(400)], SCHEMA)
    got = corpus_pipeline.mix_sources(spark, docs, "")
    assert got.columns == docs.columns
    rows = got.collect()
    times = {i: sum(r.doc_id == i for r in rows) for i in {r.doc_id for r in rows}}
    assert max(times.values()) == 2 and set(rows) <= set(docs.collect())
    # The heavier source is spread over the whole mix, not put before or after the other.
    half = len(rows) // 2
    assert all({r.source for r in part} == {"a", "b"} for part in (rows[:half], rows[half:]))


def test_all_stages_together(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tables = stored_tables()
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert stored_tables() == tables + 1
    texts = {hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()}
    assert {r.doc_id for r in got} <= {*range(40), 51, 52, None} and len(got) > 40
    # What the ids decode to is a text of the corpus, but for the document that lost its notice.
    assert {r.doc_id for r in got if r.decoded_sha256 not in texts} <= {52}
