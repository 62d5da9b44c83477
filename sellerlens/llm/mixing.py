"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots of equal length in words. Slot n belongs to the
source whose share of the unit interval holds the fractional part of n times the
golden ratio, so every stretch of the mix, however short, keeps close to the
weights. The k-th slot of a source takes the k-th block of its shuffled words; a
source that is asked for more than it has starts over once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored

SLOT_WORDS = 1024
# The mix holds this many times all words, and no source more than this many times its own.
MIX_SHARE, MOST_REPEATS = 1.5, 2
GOLDEN = 0.6180339887498949
# Shuffled documents and slots are numbered within cells and chunks, whose totals are then added up.
CELLS, CHUNK, GRID = 4096, 1 << 16, 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never NULL and keeps NULL apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sources: DataFrame, share: float = MIX_SHARE) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source_size``, ``weight``).

    Targets are in proportion to the weights and add up to ``share`` of all
    words, but stop at twice a source's size; what that leaves over goes to the
    other sources by weight, until none is above its limit.
    """
    limit = (MOST_REPEATS * F.col("source_size")).cast("double")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, capped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        at_limit, held, weight = sources.agg(F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                             F.sum(F.when(~full, F.col("weight")))).first()
        if at_limit == capped or not weight:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(float(level))))
        level, capped = (total - held) / weight, at_limit


def _running(table: DataFrame, group: list[str], cell: str, value: Column, order: list, name: str) -> DataFrame:
    """Sum of ``value`` over all earlier rows of a group, in order of ``cell`` and ``order``, without a task per group."""
    totals = table.groupBy(*group, cell).agg(F.sum(value).alias("in_cell"))
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, cell, F.coalesce(F.sum("in_cell").over(before), F.lit(0)).alias("before_cell"))
    within = Window.partitionBy(*group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (table.withColumn("before_row", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(totals, [*group, cell]).withColumn(name, F.col("before_cell") + F.col("before_row"))
            .drop("before_cell", "before_row"))


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, its source's ``key``, and ``block``: how many earlier slots that source has."""
    order = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    shares = (targets.withColumn("low", F.coalesce(F.sum("target").over(order), F.lit(0.0)))
              .withColumn("all", F.sum("target").over(Window.partitionBy())).where("target > 0")
              .select("key", (F.col("low") / F.col("all")).alias("low"), ((F.col("low") + F.col("target")) / F.col("all")).alias("high")))
    # A grid over the unit interval turns "the share that holds this point" into an equality.
    shares = shares.withColumn("square", F.explode(F.sequence(F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID))))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), F.pmod(F.col("id") * GOLDEN, F.lit(1.0)).alias("point"))
    taken = (points.withColumn("square", F.floor(F.col("point") * GRID)).join(shares, "square")
             .where("point >= low and point < high")
             .select("slot", "key", F.floor(F.col("slot") / CHUNK).alias("chunk")))
    return _running(taken, ["key"], "chunk", F.lit(1), ["slot"], "block").select("slot", "key", "block")


def mix_documents(sizes: DataFrame, weights: DataFrame, share: float = MIX_SHARE) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents, and the sources with their targets.

    ``sizes`` has ``doc_id``, ``key`` and ``size`` (words); ``weights`` has ``key``
    and ``weight``. A piece is ``n_words`` words of a document from word
    ``first_word`` on, at place ``slot`` of the mix; a document's pieces add up to
    at most twice its size. Documents without words have no piece. The order of
    documents is a hash of their ids, so equal input gives an equal mix.
    """
    sources = stored(sizes.groupBy("key").agg(F.sum("size").alias("source_size")).join(weights, "key"))
    targets = stored(source_targets(sources, share).withColumn("words", F.round("target").cast("long")))
    slots = targets.agg(F.sum(F.ceil(F.col("words") / SLOT_WORDS))).first()[0] or 0
    shuffled = sizes.where("size > 0").withColumn("place", F.xxhash64("doc_id", F.lit("mix")))
    shuffled = _running(shuffled.withColumn("cell", F.pmod("place", F.lit(CELLS))), ["key"], "cell", F.col("size"), ["place", "doc_id"], "begin")
    rounds = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))
    pieces = (shuffled.join(targets.select("key", "source_size", "words"), "key").withColumn("round", rounds)
              .withColumn("begin", F.col("begin") + F.col("round") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), "words")).where("begin < end")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / SLOT_WORDS), F.floor((F.col("end") - 1) / SLOT_WORDS))))
              .withColumn("from", F.greatest("begin", F.col("block") * SLOT_WORDS))
              .withColumn("to", F.least("end", (F.col("block") + 1) * SLOT_WORDS)))
    # A source may get a slot or two fewer than it has blocks; those blocks end the mix.
    mixed = pieces.join(slot_schedule(targets, slots), ["key", "block"], "left").select(
        F.coalesce("slot", F.lit(slots) + F.col("block")).alias("slot"), "key", "doc_id",
        (F.col("from") - F.col("begin")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    return mixed, targets


def alternating_weights(keys: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for the sources in order of their names, NULL last, repeating. ``keys`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    return keys.select("key", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int")).alias("weight"))


def document_shares(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, how many words the mix takes of it, and from which slots."""
    sizes = stored(docs.select("doc_id", source_key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size")))
    mixed, targets = mix_documents(sizes, alternating_weights(stored(sizes.select("key").distinct())))
    taken = mixed.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
    return (sizes.join(targets.select("key", "source_size", "target"), "key").join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot", "last_slot"))


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source."""
    return document_shares(spark.read.parquet(f"{root}/documents.parquet"))
