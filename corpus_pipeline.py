"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents its predecessor kept and is written before the
next one starts, so a failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.bpe import RANK_FILE, encode_texts
from sellerlens.llm.mixing import document_shares
from sellerlens.llm.near_duplicates import near_duplicates
from sellerlens.llm.quality import quality_verdicts
from sellerlens.llm.repeated_lines import remove_repeated_lines
from sellerlens.llm.storage import drop_stored, stored, stored_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; of rows that share an id, or have none, all stay if one passes."""
    passed = quality_verdicts(docs).where("kept").select(F.col("doc_id").alias("passed_id")).distinct()
    return docs.join(passed, docs["doc_id"].eqNullSafe(F.col("passed_id")), "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines; those that were nothing else go."""
    # Written first: each use of the new text below would otherwise compute it again.
    cleaned = stored(remove_repeated_lines(docs))
    left = cleaned.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    columns = {"n_chars": F.length("text").cast("long").alias("n_chars")}
    return left.select(*[columns.get(c, F.col(c)) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share at least 80 % of their shingles; documents without an id stay."""
    return docs.join(near_duplicates(docs, similar_pct=80).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number, at its places in the mix.

    A document is left out, taken once or taken twice; the second copy stands where
    the mix last uses it. So every stretch of the result is close to the weights.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    places = document_shares(docs).where("size > 0").select(
        "doc_id", F.explode(F.slice(F.array("first_slot", "last_slot"), 1, times)).alias("slot"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(places, "doc_id").orderBy("slot", "doc_id").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and a digest of what they decode to, with the vocabulary in ``$TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; of the tables they write, only the result stays."""
    docs, first = spark.read.parquet(f"{sf_dir}/documents.parquet"), stored_tables()
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        drop_stored(spark, first, keep_last=True)
    return docs
