"""Near-duplicate documents by SetSketch registers, and the groups they form.

A document's distinct five-word shingles are summarised in 160 registers. Each
register keeps the smallest of exponentially distributed hash values, stored as
a truncated logarithm: registers merge by taking the larger value, and two
documents agree in a register with a probability close to their Jaccard
similarity. Documents that agree in a whole band of registers become candidates;
the likelihood of all their registers discards pairs that can't be similar
enough; the rest are confirmed on their full shingle sets.

With 32 bands of 5 registers, a pair at the default similarity of 0.85 is missed
with probability (1 - 0.85^5)^32, about 7 in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.components import connected_components
from sellerlens.llm.storage import stored
from sellerlens.llm.words import Texts, keys_in_row, mixed, stretch_hashes, text_chunks, word_windows, words_of

SHINGLE = 5
# The bands and bit checks below find pairs from LEAST_PCT on; lower similarities are refused.
SIMILAR_PCT, LEAST_PCT = 85, 80
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
# Base and rate of the registers' logarithmic scale: values spread over some 25,000 steps of 0.1 %.
BASE, RATE = 1.001, 20.0
# A pair is dropped unseen only if its registers are e^10 times likelier at another similarity.
DOUBT = 10.0
# The lowest bits of 128 registers differ in about 10 places at a similarity of 0.85, and in over
# 30 with a probability below one in ten million; unrelated sets differ in about 64.
CHECK_BITS, MOST_DIFFERENT = 128, 30
# How often each set is compared with its likeliest partner in another component before all others.
BEST_FIRST = 1
# Buckets of up to this many sets are compared as pairs, larger ones slice against slice.
SMALL_BUCKET = 8
SLICE_SETS, SLICE_BYTES = 512, 8 << 20

_FACTORS = np.random.default_rng(7).integers(0, 2**31, (2, REGISTERS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, in row order; a text of 1 to 4 words is one shingle."""
    words = words_of(texts, lower=True)
    first, hashes = word_windows(words, SHINGLE)
    owner = np.repeat(np.arange(len(texts)), words.counts())[first]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE))
    whole = stretch_hashes(words.hash, words.bounds[short], words.bounds[short + 1])
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    _, kept = np.unique(keys_in_row(owner, hashes), return_index=True)
    kept = kept[np.argsort(owner[kept], kind="stable")]
    return owner[kept], hashes[kept]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            owner, hashes = shingles(texts)
            count = np.bincount(owner, minlength=len(texts))
            some = np.flatnonzero(count)
            starts = (np.cumsum(count) - count)[some]
            sums = np.zeros((2, len(texts)), np.uint64)
            least = np.zeros((REGISTERS, len(some)), np.uint32)
            if len(some):
                sums[0, some] = np.add.reduceat(hashes, starts)
                sums[1, some] = np.add.reduceat(mixed(hashes + np.uint64(1)), starts)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                value = np.empty_like(short)
                for i in range(REGISTERS):
                    np.multiply(short, _FACTORS[0, i], out=value)
                    value += _FACTORS[1, i]
                    least[i] = np.minimum.reduceat(value, starts)
            minima = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
            registers = np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 65535).astype("<u2").T
            low = np.zeros((len(texts), CHECK_BITS // 64), np.int64)
            low[some] = np.ascontiguousarray(np.packbits((registers[:, :CHECK_BITS] & 1).astype(bool), axis=1)).view(np.int64)
            packed = np.full(len(texts), None, object)
            packed[some] = [row.tobytes() for row in registers]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(count.astype(np.int64)), pa.array(np.diff(texts.bounds)),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(low[:, 0]), pa.array(low[:, 1]), pa.array(packed, pa.binary())],
                names=["doc_id", "n_shingles", "n_bytes", "sum1", "sum2", "bits1", "bits2", "registers"])


def _log_likelihood(j: np.ndarray, more: np.ndarray, less: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Of similarity ``j`` given how many registers of one set are larger and smaller than the other's; ``u``: its share of both sizes."""
    def chance(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    above, below = chance(u - (1 - u) * j), chance((1 - u) - u * j)
    return more * np.log(above) + less * np.log(below) + (REGISTERS - more - less) * np.log(np.clip(1 - above - below, 1e-12, 1))


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
                         needed: float) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest similarity of each pair of register rows, and whether ``needed`` remains possible."""
    more, less, u = (a > b).sum(1), (a < b).sum(1), size_a / (size_a + size_b)
    low, high = np.zeros(len(a)), np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    reachable = high >= needed
    for _ in range(30):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        rising = _log_likelihood(left, more, less, u) < _log_likelihood(right, more, less, u)
        low, high = np.where(rising, left, low), np.where(rising, high, right)
    best = (low + high) / 2
    gap = _log_likelihood(best, more, less, u) - _log_likelihood(np.full(len(a), needed), more, less, u)
    return best, reachable & ((best >= needed) | (gap <= DOUBT))


def _likely(pairs: DataFrame, sets: DataFrame, similar_pct: int) -> DataFrame:
    """Pairs whose registers leave ``similar_pct`` possible, with the estimated similarity."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")]
            best, possible = estimated_similarity(a, b, *sizes, needed=similar_pct / 100)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(best)],
                                             names=["a", "b", "similarity"]).filter(pa.array(possible))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("registers").alias(f"registers_{side}"),
                                       F.col("n_shingles").alias(f"n_{side}")), side)
    return pairs.mapInArrow(estimate, "a long, b long, similarity double")


def _confirmed(pairs: DataFrame, docs: DataFrame, similar_pct: int) -> DataFrame:
    """The pairs that reach ``similar_pct`` on their full shingle sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                keys, sizes = [], []
                for side in ("text_a", "text_b"):
                    found = [(keys_in_row(owner + texts.first, hashes), np.bincount(owner, minlength=len(texts)))
                             for texts in text_chunks(part.column(side)) for owner, hashes in [shingles(texts)]]
                    keys.append(np.concatenate([k for k, _ in found]))
                    sizes.append(np.concatenate([n for _, n in found]))
                _, in_a, _ = np.intersect1d(*keys, assume_unique=True, return_indices=True)
                common = np.bincount(np.repeat(np.arange(len(part)), sizes[0])[in_a], minlength=len(part))
                same = 100 * common >= similar_pct * (sizes[0] + sizes[1] - common)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(same))

    needed = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()).distinct()
    texts = stored(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"))
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _labelled(table: DataFrame, labels: DataFrame | None, *columns: str) -> DataFrame:
    """Add ``label_<column>``: the component found so far of each id, itself if none."""
    for c in columns:
        if labels is None:
            table = table.withColumn(f"label_{c}", F.col(c))
        else:
            table = (table.join(labels.select(F.col("id").alias(c), F.col("component").alias("found")), c, "left")
                     .withColumn(f"label_{c}", F.coalesce("found", c)).drop("found"))
    return table


def _common(keys: tuple[np.ndarray, np.ndarray], rows: int, split: int) -> np.ndarray:
    """How many hashes each of the first ``split`` rows shares with each of the others; ``keys`` are rows and their hashes."""
    owner, (_, code, seen) = keys[0], np.unique(keys[1], return_inverse=True, return_counts=True)
    shared = seen[code] > 1
    owner, (_, code) = owner[shared], np.unique(code[shared], return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((split, rows - split))
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        part = slice(*np.searchsorted(code, [low, low + 4096]))
        has = np.zeros((rows, 4096), np.float32)
        has[owner[part], code[part] - low] = 1
        common += has[:split] @ has[split:].T
    return common


def _joined(a: np.ndarray, b: np.ndarray, rows: int) -> np.ndarray:
    """For each row the smallest row it is connected with by the links ``a``-``b``."""
    root = np.arange(rows)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_between(left: pa.Table, right: pa.Table, band: int, similar_pct: int) -> tuple[np.ndarray, np.ndarray]:
    """Connections between two slices of a band's bucket: each connected set once, with the smallest row of its group.

    Sets already known to be connected aren't compared, nor are those that share
    an earlier band, because they meet in that band's bucket.
    """
    both, split = pa.concat_tables([left, right]), len(left)
    ids, label, size = (both.column(c).to_numpy() for c in ("id", "label", "n_shingles"))
    registers = np.frombuffer(b"".join(both.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
    bands = stretch_hashes(registers.ravel().astype(np.uint64), *(np.arange(len(ids) * BANDS) * ROWS + end for end in (0, ROWS)))
    bands = bands.reshape(-1, BANDS)
    open_ = label[:split, None] != label[split:]
    if right is left:
        open_ &= ids[:split, None] < ids[split:]
    for earlier in range(band):
        open_ &= bands[:split, None, earlier] != bands[split:, earlier]
    a, b = np.nonzero(open_)
    b += split
    possible = [estimated_similarity(registers[a[at:at + 16384]], registers[b[at:at + 16384]], size[a[at:at + 16384]].astype(float),
                                     size[b[at:at + 16384]].astype(float), similar_pct / 100)[1] for at in range(0, len(a), 16384)]
    if not possible or not np.concatenate(possible).any():
        return ids[:0], ids[:0]
    a, b = (rows[np.concatenate(possible)] for rows in (a, b))
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    texts = text_chunks(both.column("text").take(pa.array(used)).combine_chunks())
    found = [(owner + part.first, hashes) for part in texts for owner, hashes in [shingles(part)]]
    first = int(np.searchsorted(used, split))
    common = _common(tuple(np.concatenate(column) for column in zip(*found)), len(used), first)[a, b - first]
    same = 100 * common >= similar_pct * (size[used[a]] + size[used[b]] - common)
    root = _joined(a[same], b[same], len(used))
    linked = np.flatnonzero(root != np.arange(len(used)))
    return ids[used[root[linked]]], ids[used[linked]]


def _links_in_large_buckets(members: DataFrame, sets: DataFrame, docs: DataFrame, similar_pct: int) -> DataFrame:
    """Links between the components (``label``) of each bucket, found slice against slice.

    The members outside a bucket's largest component meet each other and that
    component; the largest component isn't compared with itself. Only
    connections leave a task, at most one for each member of its two slices.
    """
    main = (members.groupBy("bucket", "label").count().groupBy("bucket")
            .agg(F.max_by("label", F.struct("count", "label")).alias("main")))
    members = (members.join(sets.select("id", "n_bytes"), "id").join(main, "bucket")
               .withColumn("other", F.col("label") != F.col("main")).drop("main"))

    def slices(which):
        return F.greatest(F.ceil(F.count_if(which) / SLICE_SETS), F.ceil(F.sum(F.when(which, F.col("n_bytes"))) / SLICE_BYTES)).cast("int")

    counts = members.groupBy("bucket").agg(slices(F.col("other")).alias("others"), slices(~F.col("other")).alias("mains"))
    spot = F.xxhash64("id", F.lit("slice"))
    dealt = (members.join(counts, "bucket")
             .withColumn("slice", F.when(F.col("other"), F.pmod(spot, "others")).otherwise(F.col("others") + F.pmod(spot, "mains")).cast("int"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("others") + F.when(F.col("other"), F.col("mains")).otherwise(0) - 1)))
             .select("id", "label", "bucket", "band", "slice", F.least("slice", "partner").alias("low"), F.greatest("slice", "partner").alias("high")))
    content = sets.select("id", "n_shingles", "registers").join(docs.select(F.col("doc_id").alias("id"), "text"), "id")

    def compare(table: pa.Table) -> pa.Table:
        low, high, band = (table.column(c)[0].as_py() for c in ("low", "high", "band"))
        at = table.column("slice").to_numpy()
        left = table.filter(pa.array(at == low))
        right = left if low == high else table.filter(pa.array(at == high))
        a, b = links_between(left, right, band, similar_pct)
        return pa.table({"a": a, "b": b})

    return dealt.join(content, "id").groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def _linked_sets(sets: DataFrame, docs: DataFrame, similar_pct: int) -> DataFrame | None:
    """Components of distinct shingle sets; ``None`` if no two are linked.

    Within a band bucket everything is first compared with one member, which
    connects most groups. In buckets that still hold several components, all
    members of small ones are paired, and those of large ones meet one more
    member. What is left in large buckets is compared slice against slice, so
    every two members of a bucket end up connected or compared.
    """
    bands = F.posexplode(F.array(*[F.xxhash64(F.substring("registers", 2 * ROWS * i + 1, 2 * ROWS), F.lit(i)) for i in range(BANDS)]))
    open_buckets = stored(sets.select("id", bands.alias("band", "bucket")))
    counts = open_buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.min("id").alias("first")).where("members > 1")
    open_buckets = stored(open_buckets.join(counts, "bucket"))
    links, labels, compared = None, None, None
    for paired in (False, True):
        if not paired:
            pairs = open_buckets.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
        else:
            # A member's place in its bucket, in an order that needs no sorting; the first was compared before.
            spot = F.pmod(F.xxhash64("id", F.lit("place")), F.lit(1 << 30)) / (1 << 30) * F.col("members")
            placed = (open_buckets.where("id <> first").join(sets.select("id", "bits1", "bits2"), "id").withColumn("spot", spot))
            chosen = placed.where((F.col("members") <= SMALL_BUCKET) | (F.col("spot") < 1)).select(
                "bucket", *[F.col(c).alias(f"{c}_a") for c in ("id", "label", "spot", "bits1", "bits2")])
            different = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_a"))) for c in ("bits1", "bits2"))
            pairs = placed.join(chosen, "bucket").where("label <> label_a and (spot > spot_a or (spot = spot_a and id > id_a))")
            pairs = pairs.where(different <= MOST_DIFFERENT).select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b"))
            pairs = pairs.distinct().join(compared, ["a", "b"], "left_anti")
        compared = stored(pairs)
        pairs = stored(_likely(compared, sets, similar_pct))
        # The likeliest partner of each set usually connects it; only pairs still apart then need their texts compared.
        for attempt in range(BEST_FIRST + 1):
            pairs = stored(_labelled(pairs, labels, "a", "b").where("label_a <> label_b").select("a", "b", "similarity"))
            if pairs.isEmpty():
                break
            if attempt < BEST_FIRST:
                chosen = stored(pairs.groupBy("b").agg(F.max_by("a", "similarity").alias("a")).select("a", "b"))
                pairs = pairs.join(chosen, ["a", "b"], "left_anti")
            else:
                chosen = pairs.select("a", "b")
            found = stored(_confirmed(chosen, docs, similar_pct))
            if not found.isEmpty():
                links = found if links is None else links.unionByName(found)
                labels = connected_components(links)
        # Only buckets that still span several components need more.
        labelled = _labelled(open_buckets.drop("label"), labels, "id").withColumnRenamed("label_id", "label")
        spread = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
        open_buckets = stored(labelled.join(spread.select("bucket"), "bucket", "left_semi"))
    large = open_buckets.where(F.col("members") > SMALL_BUCKET)
    if large.isEmpty():
        return labels
    found = stored(_links_in_large_buckets(large.select("id", "label", "band", "bucket"), sets, docs, similar_pct))
    if found.isEmpty():
        return labels
    return connected_components(found if links is None else links.unionByName(found))


def near_duplicates(docs: DataFrame, similar_pct: int = SIMILAR_PCT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when 100 * common shingles >= ``similar_pct`` * all
    shingles of both; a component's id is its smallest ``doc_id``, and only that
    document is kept. Letters A-Z are lower-cased. Text without words, or NULL,
    has no shingles and is linked with nothing. Below 80 % links would be missed,
    so such a ``similar_pct`` raises an error.
    """
    if similar_pct < LEAST_PCT:
        raise ValueError(f"similar_pct must be at least {LEAST_PCT}, not {similar_pct}")
    sketches = stored(docs.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, n_bytes long, sum1 long, sum2 long, bits1 long, bits2 long, registers binary"))
    same = ["n_shingles", "sum1", "sum2"]
    sets = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), *[F.max(c).alias(c) for c in ("n_bytes", "bits1", "bits2", "registers")]))
    labels = _linked_sets(sets, docs, similar_pct)
    groups = _labelled(sets.select(*same, "id"), labels, "id").select(*same, "label_id")
    found = sketches.select("doc_id", *same).join(groups, same, "left")
    component = F.coalesce("label_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
