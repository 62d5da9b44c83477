"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs reject clean text of a source that simply writes differently.
Here every (language, source) pair is summarised by one quantile sketch per
measure: counts of values in steps of 1 %. Such sketches merge by adding up, in any
order to the same result, so a language's own limits come from its sources'
sketches without a second pass, and a rerun gives the same limits. A document is rejected when a measure lies far
outside the middle half of both its source and its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored
from sellerlens.llm.words import keys_in_row, line_hashes, text_chunks, word_windows, words_of

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
REPEAT_WINDOW = 3
# How many widths of the middle half a measure may lie outside it, and the least
# width that counts: without it, a source of near-identical texts would reject
# any text that differs at all.
FENCE_WIDTHS = 4.0
# Ratio between neighbouring steps of a sketch, and the step that stands for zero.
STEP, ZERO_STEP = 1.01, -10_000
LEAST_WIDTH = {"word_length": 0.25, "symbols_per_word": 0.05, "repeated_share": 0.1, "duplicate_lines_per_word": 0.02}

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _measure(column: pa.Array) -> list[np.ndarray]:
    parts = []
    for texts in text_chunks(column):
        words = words_of(texts)
        data, n = texts.data, len(texts)
        letters = ~_SPACES[data] & ((data & 0xC0) != 0x80)
        start, end, hashes, row = line_hashes(texts)
        worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        lines, row = keys_in_row(row[worded], hashes[worded]), row[worded]
        _, kept = np.unique(lines, return_index=True)
        repeated = np.bincount(row, minlength=n) - np.bincount(row[kept], minlength=n)
        first, windows = word_windows(words, REPEAT_WINDOW)
        owner = np.repeat(np.arange(n), words.counts())
        _, which, times = np.unique(keys_in_row(owner[first], windows), return_inverse=True, return_counts=True)
        first = first[times[which] > 1]
        covered = np.zeros(len(owner) + REPEAT_WINDOW, bool)
        for k in range(REPEAT_WINDOW):
            covered[first + k] = True
        parts.append((words.counts(), _total(letters, texts.bounds), _total(_SYMBOLS[data], texts.bounds), repeated,
                      np.bincount(owner[covered[:len(owner)]], minlength=n)))
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(_MEASURES)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [pa.array(x.astype(np.int64)) for x in _measure(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "lang", "source")] + counts,
                                         names=["doc_id", "lang", "source", *_MEASURES])


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, character, symbol, duplicate-line and repetition counts of every whole text.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line;
    ``n_repeat_words`` counts words inside three-word windows that occur at least
    twice in the text. A NULL or empty text has zero everywhere.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{m} long" for m in _MEASURES)
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        _measure_batches, schema)


def _ratios() -> dict[str, Column]:
    words = F.nullif(F.col("n_words"), F.lit(0)).cast("double")
    return {
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
    }


def value_sketch(judged: DataFrame, keys: list[str]) -> DataFrame:
    """Quantile sketches of every measure: ``n`` values per group, ``measure`` and ``step``."""
    long = judged.unpivot(keys, list(LEAST_WIDTH), "measure", "value")
    step = F.when(F.col("value") > 0, F.round(F.log("value") / F.log(F.lit(STEP)))).otherwise(ZERO_STEP).cast("int")
    return long.where("value is not null").groupBy(*keys, "measure", step.alias("step")).agg(F.count("*").alias("n"))


def _fences(sketches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Lowest and highest value of each measure that counts as ordinary in a group."""
    group = Window.partitionBy(*keys, "measure")
    reached = F.sum("n").over(group.orderBy("step")) / F.sum("n").over(group)
    value = F.when(F.col("step") == ZERO_STEP, 0.0).otherwise(F.pow(F.lit(STEP), F.col("step")))
    ranked = sketches.select(*keys, "measure", value.alias("value"), reached.alias("reached"))
    out = []
    for name, least in LEAST_WIDTH.items():
        low, high = (F.min(F.when((F.col("measure") == name) & (F.col("reached") >= q), F.col("value"))) for q in (0.25, 0.75))
        width = F.greatest(high - low, F.lit(least)) * FENCE_WIDTHS
        out += [(low - width).alias(f"{prefix}_{name}_low"), (high + width).alias(f"{prefix}_{name}_high")]
    return ranked.groupBy(*keys).agg(*out)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated windows; these never shape the limits. NULL languages and sources
    form groups of their own. In an empty table nothing is judged.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    measured = stored(text_measures(docs).withColumn("base_failed", base))
    keys = ["lang_key", "source_key"]
    # A leading mark keeps NULL apart from an empty name.
    judged = measured.withColumns(_ratios()).withColumns(
        {f"{k}_key": F.coalesce(F.concat(F.lit("="), F.col(k)), F.lit("")) for k in ("lang", "source")})
    by_source = stored(value_sketch(judged.where(~F.col("base_failed")), keys))
    by_lang = by_source.groupBy("lang_key", "measure", "step").agg(F.sum("n").alias("n"))
    judged = (judged.join(_fences(by_source, keys, "source"), keys, "left")
              .join(_fences(by_lang, ["lang_key"], "lang"), "lang_key", "left"))
    outlier = F.lit(False)
    for m in LEAST_WIDTH:
        outside = F.lit(True)
        for scope in ("source", "lang"):
            outside = outside & ~F.col(m).between(F.col(f"{scope}_{m}_low"), F.col(f"{scope}_{m}_high"))
        outlier = outlier | F.coalesce(outside, F.lit(False))
    return judged.select("doc_id", *_MEASURES, "base_failed", (~F.col("base_failed") & ~outlier).alias("kept"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))
