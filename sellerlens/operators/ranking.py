"""Standing of rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts of a doubling: values within about 4 % of each other share a band.
BANDS_PER_DOUBLING = 16


def rows_below(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add ``below``, the rows of the same group with a lower ``value``, and ``valued``, those with any.

    Rows are counted per distinct value first, so a common value is one row. The
    values are then numbered within bands of similar size and the bands among each
    other. No task sees a whole group, however many rows it has. Without a value
    both are NULL. Group keys are compared by plain equality, so fill NULL keys first.
    """
    size = F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * BANDS_PER_DOUBLING)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("__n"))
              .withColumn("__band", size))
    earlier = Window.partitionBy(*group, "__band").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("__inside", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    lower = Window.partitionBy(*group).orderBy("__band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (counts.groupBy(*group, "__band").agg(F.sum("__n").alias("__all"))
             .withColumn("__lower", F.coalesce(F.sum("__all").over(lower), F.lit(0)))
             .withColumn("valued", F.sum("__all").over(Window.partitionBy(*group))).drop("__all"))
    numbered = inside.join(bands, [*group, "__band"]).select(*group, value, (F.col("__inside") + F.col("__lower")).alias("below"), "valued")
    return df.join(numbered, [*group, value], "left")
