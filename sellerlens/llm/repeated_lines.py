"""Delete later copies of repeated runs of lines.

All suffixes of all documents' line sequences are ranked by prefix doubling:
lines are ranked first, and the ranks of two neighbouring stretches give the rank
of the stretch twice as long. A rank is the place of the first suffix that begins
with the same lines, so suffixes of one rank form an interval with a common
prefix of at least that length, and every member but the first is a later copy.
Suffixes whose prefix occurs once drop out, and doubling ends when none is left.
The longest copies that overlap make up a maximal repeated run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored

# A shared passage is often one line. A larger minimum spares lines that texts share by chance, whatever their length.
MIN_LINES = 1
_FILLED = r"[^\x20\x09-\x0D]"


def _ranked(suffixes: DataFrame, *parts: str) -> DataFrame:
    """Rank suffixes by ``parts``; those that are alone with theirs are left out."""
    # Written before the join, so that Spark can split the copies of a very common line over several tasks.
    groups = stored(suffixes.groupBy(*parts).agg(F.min("place").alias("rank"), F.count("*").alias("members")).where("members > 1"))
    return stored(suffixes.join(groups, list(parts)).select("doc_id", "n", "place", "rank"))


def _extended(ranked: DataFrame, by: int) -> DataFrame:
    """Rank the stretches that reach ``by`` lines further; each is the rank here and the one ``by`` lines on."""
    further = ranked.select("doc_id", (F.col("n") - by).alias("n"), F.col("rank").alias("far")).distinct()
    return _ranked(stored(ranked.withColumnRenamed("rank", "near").join(further, ["doc_id", "n"])), "near", "far")


def _suffix_reaches(docs: DataFrame, min_lines: int) -> DataFrame:
    """``doc_id``, ``n`` and ``reach`` of every suffix whose first ``min_lines`` lines or more are found earlier.

    ``reach`` is ``min_lines`` or a power of two times that; ``n`` counts lines that aren't blank, from 0.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_FILLED))
    lines = F.posexplode(F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("h1"), F.hash(line, F.length(line)).alias("h2"))))
    found = docs.where("doc_id is not null").select("doc_id", lines.alias("n", "line")).select("doc_id", "n", "line.h1", "line.h2")
    # Documents in order of their ids, lines in order within each.
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(2**31).cast("decimal(10,0)") + F.col("n")
    ranked, length, reaches = _ranked(found.withColumn("place", place), "h1", "h2"), 1, None
    while length < min_lines:
        by = min(length, min_lines - length)
        ranked, length = _extended(ranked, by), length + by
    while not ranked.isEmpty():
        copies = ranked.where("rank < place").select("doc_id", "n", F.lit(length).alias("reach"))
        reaches = copies if reaches is None else reaches.unionByName(copies)
        ranked, length = _extended(ranked, length), 2 * length
    if reaches is None:
        return ranked.select("doc_id", "n", F.lit(length).alias("reach"))
    return reaches.groupBy("doc_id", "n").agg(F.max("reach").alias("reach"))


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``doc_id``, ``first`` and ``n_lines`` of every maximal run of lines found earlier; blank lines don't count.

    Every line of a run lies in ``min_lines`` lines or more that occur in the same order earlier.
    """
    order, end = Window.partitionBy("doc_id").orderBy("n"), F.col("n") + F.col("reach")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("n") >= F.coalesce(F.max(end).over(earlier), F.lit(0))
    runs = _suffix_reaches(docs, min_lines).withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return runs.groupBy("doc_id", "run").agg(F.min("n").alias("first"), (F.max(end) - F.min("n")).alias("n_lines")).drop("run")


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the sorted positions ``gone``, by copying the stretches in between."""
    edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    stretches = F.transform(F.sequence(F.lit(1), F.size(edges) - 1),
                            lambda i: F.slice(lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1))
    return F.flatten(stretches)


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, and ``n_removed_lines``.

    The first copy, by ``doc_id`` and then by place in the text, stays. Blank
    lines neither count nor go. A document that was nothing but copies keeps an
    empty or blank text; NULL stays NULL. Documents without an id keep their text
    and take no part; rows that share an id lose the same lines, and none for being
    copies of each other. Other columns pass through unchanged, but for a former
    ``n_removed_lines``.
    """
    gone = repeated_runs(docs, min_lines).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "n_lines"))).alias("runs"))
    gone = gone.select("doc_id", F.flatten(F.transform("runs", lambda r: F.sequence(r.first, r.first + r.n_lines - 1))).alias("gone"))
    # The table's own columns stay inside a struct, where they can't clash with the ones made here.
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    lines = F.split("row.text", "\n")
    filled = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(_FILLED), i)), lambda i: i.isNotNull())
    joined = joined.withColumn("filled", F.when(F.col("gone").isNotNull(), filled))
    at = F.filter(F.transform("gone", lambda n: F.get(F.col("filled"), n)), lambda i: i.isNotNull())
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(_without(lines, at), "\n"))
    kept = [c for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in kept],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed_lines"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its later copies of repeated lines deleted."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
