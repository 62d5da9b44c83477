"""A Merkle tree over a dataset, with a proof for every document.

Documents are the leaves of one tree per source, and the sources' roots are the
leaves of the tree above. A run of three neighbours makes a parent. Leaves are
appended one after the other: a subtree that waits for its siblings keeps the
witnesses its leaves have so far, and each sibling that completes a run extends
them. Large trees are built in aligned blocks, one task each; the roots of the
blocks are then appended in the same way to the tree above them, whose witnesses
extend those of all leaves below.

Digests are SHA-256 in lowercase hexadecimal, and a parent is the digest of its
children's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.mixing import source_key
from sellerlens.llm.storage import stored

RUN = 3
# Levels that one task builds: 2,187 leaves.
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before: string, after: string>>"
_STEP_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value's UTF-8 length, a colon and the value; ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class OpenTree:
    """A tree that grows by appended leaves; ``steps[i]`` is leaf ``i``'s witness so far.

    A step holds the siblings before and after the leaf's subtree at one level.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[str, int, int]]] = []
        self.steps: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.steps.append([])
        self._add(0, digest, len(self.steps) - 1, len(self.steps))

    def _add(self, level: int, digest: str, first: int, end: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first, end))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1:]))
            for steps in self.steps[first:end]:
                steps.append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def close(self, levels: int) -> str:
        """Complete what is open up to ``levels`` levels; returns the root."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def _levels(leaves: int) -> int:
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def _block_witnesses(rows: pa.Table, levels: int) -> pa.Table:
    """Witnesses of one block's leaves; a block of a larger tree always has its full height."""
    rows = rows.sort_by("position").combine_chunks()
    size = rows.column("size")[0].as_py()
    tree = OpenTree()
    for digest in rows.column("digest").to_pylist():
        tree.append(digest)
    root = tree.close(min(_levels(size), levels))
    steps = pa.array([[{"before": b, "after": a} for b, a in steps] for steps in tree.steps], _STEP_TYPE)
    return rows.append_column("root", pa.array([root] * len(rows), pa.string())).append_column("steps", steps)


def numbered(table: DataFrame, group: str, *order: Column) -> DataFrame:
    """Add ``position`` (from 0) of each row within ``group``, and the group's ``size``.

    Rows are dealt out by ranges of the whole order, so a large group is numbered
    by many tasks. Only counts per range and group meet.
    """
    keys = [c.alias(f"order_{i}") for i, c in enumerate(order)]
    names = [f"order_{i}" for i in range(len(order))]
    ranged = stored(table.select("*", *keys).repartitionByRange(group, *names).withColumn("range", F.spark_partition_id()))
    counts = ranged.groupBy(group, "range").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"),
                           F.sum("rows").over(Window.partitionBy(group)).alias("size"))
    within = F.row_number().over(Window.partitionBy(group, "range").orderBy(*names)) - 1
    return (ranged.withColumn("position", within).join(counts, [group, "range"])
            .withColumn("position", F.col("position") + F.col("earlier")).drop("range", "earlier", *names))


def tree_witnesses(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``root`` and ``steps`` (the witness, lowest level first) to the leaves of any number of trees.

    ``leaves`` has ``tree``, ``position`` (from 0), ``size`` (leaves of the tree)
    and ``digest``; other columns pass through. A task builds ``block_levels`` levels.
    """
    width = RUN ** block_levels
    blocks = leaves.withColumn("block", F.expr(f"position div {width}"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema] + ["root string", f"steps {_STEPS}"])
    built = stored(blocks.groupBy("tree", "block").applyInArrow(lambda rows: _block_witnesses(rows, block_levels), schema))
    large = built.where(F.col("size") > width)
    if large.isEmpty():
        return built.drop("block")
    above = large.groupBy("tree", F.col("block").alias("position")).agg(
        F.ceil(F.first("size") / width).cast("long").alias("size"), F.first("root").alias("digest"))
    above = tree_witnesses(above, block_levels).select("tree", F.col("position").alias("block"), F.col("root").alias("top"), F.col("steps").alias("further"))
    return (built.join(above, ["tree", "block"], "left")
            .withColumn("root", F.coalesce("top", "root"))
            .withColumn("steps", F.when(F.col("top").isNull(), F.col("steps")).otherwise(F.concat("steps", "further")))
            .drop("block", "top", "further"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def dataset_manifest(docs: DataFrame, extra: Callable[[DataFrame], dict[str, Column]] | None = None,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``steps`` of every document.

    The leaf covers the columns in ``FIELDS``. Leaves are in order of ``doc_id``
    (NULL first) and, where ids repeat, of their digests; sources are in bytewise
    order, NULL first. A source with one document has that leaf as its root, and so
    has a dataset with one source. ``extra`` adds columns computed from ``docs``.
    An empty table has no rows and no root.
    """
    added = extra(docs) if extra else {}
    leaves = stored(docs.select("doc_id", source_key(F.col("source")).alias("tree"), leaf_digest([docs[c] for c in FIELDS]).alias("digest"),
                                *[c.alias(name) for name, c in added.items()]))
    in_source = tree_witnesses(numbered(leaves, "tree", F.col("doc_id"), F.col("digest")), block_levels)
    in_source = in_source.drop("position", "size").withColumnsRenamed({"digest": "leaf", "root": "subroot", "tree": "source_key"})
    sources = stored(in_source.groupBy("source_key").agg(F.first("subroot").alias("digest"))).withColumn("tree", F.lit(0))
    in_all = tree_witnesses(numbered(sources, "tree", F.col("source_key")), block_levels).select("source_key", "root", F.col("steps").alias("further"))
    return in_source.join(in_all, "source_key").select(
        "doc_id", "leaf", "subroot", "root", F.concat("steps", "further").alias("steps"), *added)


def tamper_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the dataset's root, after deleting the line feeds of about half of them.

    A document whose ``doc_id`` has an even CRC-32 is altered before it is folded
    with its original witness, so only those that had line feeds must fail.
    """
    def altered(docs: DataFrame) -> dict[str, Column]:
        even = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 2 == 0
        text = F.when(even, F.translate(docs["text"], "\n", "")).otherwise(docs["text"])
        return {"received": leaf_digest([text if c == "text" else docs[c] for c in FIELDS])}

    proven = dataset_manifest(spark.read.parquet(f"{root}/documents.parquet"), altered)
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step.before, step.after)), "")
    found = proven.withColumn("folded_root", folded(F.col("received"), F.col("steps")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
