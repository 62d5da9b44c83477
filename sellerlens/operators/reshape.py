"""Reshaping: long and wide metric tables, tagged unions, two-level aggregates, ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lengthen(df: DataFrame, ids: Sequence[str], pairs: Mapping[str, tuple[Column, Column]],
             name: str = "metric_name", num: str = "numerator", den: str = "denominator",
             dtype: str = "double") -> DataFrame:
    """One wide row to one row per metric with its numerator and denominator.

    A single ``unpivot`` over struct columns: no union, no added shuffle, and
    NULL components are kept.
    """
    structs = {m: F.struct(n.cast(dtype).alias(num), d.cast(dtype).alias(den))
               for m, (n, d) in pairs.items()}
    wide = df.select(*ids, *[s.alias(m) for m, s in structs.items()])
    long = wide.unpivot(list(ids), list(pairs), name, "__pair")
    return long.select(*ids, name, F.col(f"__pair.{num}").alias(num), F.col(f"__pair.{den}").alias(den))


def widen(df: DataFrame, by: Sequence[str], metric: str, values: Sequence[str], names: Sequence[str],
          fill=None) -> DataFrame:
    """Long metric rows to one column per metric and value (``<metric>_<value>``).

    The metric names are given, so the pivot needs no extra pass to find them.
    An absent metric gives ``fill``.
    """
    aggs = [F.sum(v).alias(v) for v in values]
    out = df.groupBy(*by).pivot(metric, list(names)).agg(*aggs)
    if len(values) == 1:
        out = out.select(*by, *[F.col(n).alias(f"{n}_{values[0]}") for n in names])
    if fill is not None:
        out = out.fillna(fill)
    return out


def stack_tagged(tag: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Stack frames, keeping duplicates, with a source tag and NULL for missing columns."""
    out = None
    for name, f in frames.items():
        tagged = f.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def count_distribution(df: DataFrame, entity: Sequence[str], by: Sequence[str], count: Column,
                       stats: Mapping[str, Column]) -> DataFrame:
    """Count per entity within ``by``, then statistics of those counts per ``by``.

    ``stats`` are aggregate Columns over the per-entity column ``k``.
    """
    per_entity = df.groupBy(*by, *entity).agg(count.alias("k"))
    return per_entity.groupBy(*by).agg(*[c.alias(n) for n, c in stats.items()])


def ordered(df: DataFrame, *keys: Column) -> DataFrame:
    """Total order for a report; pass ``F.desc_nulls_last(...)`` etc. as keys."""
    return df.orderBy(*keys)
