"""Render logged conversations for training, each only once and at its full length.

Chat logs often hold a conversation many times: a new snapshot after every turn.
Rolling hashes over the turns identify every beginning of every conversation; one
that equals a beginning of a longer conversation, or a whole one with a smaller
id, is left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored

# Turns whose hashes one task runs over in order; longer conversations are put together from such chunks.
CHUNK_TURNS = 256


def _beginnings(turns: DataFrame) -> DataFrame:
    """For each turn of each conversation: how many rows it has up to there, and two hashes of them."""
    def hashed(salt: int):
        return F.xxhash64(F.lit(salt), "turn", F.isnull("role"), "role", F.isnull("text"), "text")

    rows = stored(turns.select("conv_id", "turn", hashed(1).alias("h1"), hashed(2).alias("h2"))
                  .groupBy("conv_id", "turn").agg(F.count("*").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
                  .withColumn("chunk", F.floor(F.col("turn") / CHUNK_TURNS)))
    chunks = rows.groupBy("conv_id", "chunk").agg(F.sum("n").alias("n0"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("conv_id", "chunk", *[F.coalesce(total.over(before), F.lit(0)).alias(name) for name, total in
                                                 (("n0", F.sum("n0")), ("x1", F.bit_xor("x1")), ("x2", F.bit_xor("x2")))])
    within = Window.partitionBy("conv_id", "chunk").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select("conv_id", "chunk", "turn", F.sum("n").over(within).alias("n"),
                        F.bit_xor("h1").over(within).alias("h1"), F.bit_xor("h2").over(within).alias("h2"))
            .join(chunks, ["conv_id", "chunk"])
            .select("conv_id", "turn", (F.col("n") + F.col("n0")).alias("n"),
                    F.col("h1").bitwiseXOR(F.col("x1")).alias("h1"), F.col("h2").bitwiseXOR(F.col("x2")).alias("h2")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that neither begin a longer one nor repeat one with a smaller id."""
    begun = stored(_beginnings(turns))
    last = begun.groupBy("conv_id").agg(F.max("turn").alias("last"))
    begun = begun.join(last, "conv_id")
    same = ["n", "h1", "h2"]
    whole = begun.where("turn = last").groupBy(*same).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(begun.where("turn < last").select(*same).distinct(), same, "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``rendered``: each maximal conversation as one text.

    Every turn becomes ``<|role|>``, a line feed, its text and ``<|end|>``. Rows that
    repeat exactly count once; rows of one turn are ordered by role and text. A NULL
    turn comes first, a NULL role is ``unknown`` and a NULL text is empty. Markers
    inside texts are broken up, so that no text can pose as a turn.
    """
    turns = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text").distinct()
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))

    def shown(turn):
        role = F.coalesce(F.nullif(F.lower(F.trim(turn.role)), F.lit("")), F.lit("unknown"))
        return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.replace(F.coalesce(turn.text, F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>"))

    return kept.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", shown), "\n").alias("rendered"))


def chat_format_job(spark: SparkSession, root: str) -> DataFrame:
    """Collapse and render all logged conversations."""
    return render_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
