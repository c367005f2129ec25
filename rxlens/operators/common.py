"""Building blocks shared by the operators: wide unit sums, long form, ranks and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_ORDER, Category, resolve_categories
from rxlens.functions.expressions import sum_or_zero


def unit_sums(categories=None) -> list[Column]:
    """One aggregate per category: its units summed, nulls skipped, 0 when none remain."""
    return [sum_or_zero(c.name).alias(c.name) for c in resolve_categories(categories)]


def row_units(cats: Sequence[Category]) -> Column:
    """Sum of the category columns of one row, nulls skipped."""
    cols = [F.coalesce(F.col(c.name), F.lit(0.0)) for c in cats]
    return sum(cols[1:], cols[0])


def total_of(cats: Sequence[Category]) -> Column:
    """Sum of already aggregated (non-null) category columns."""
    cols = [F.col(c.name) for c in cats]
    return sum(cols[1:], cols[0])


def to_long(df: DataFrame, keep: Sequence[str], values: Sequence[tuple[str, Column]],
            name_col: str = "category", value_col: str = "units",
            order_col: str | None = None) -> DataFrame:
    """Turn one value column per category into rows ``(keep..., name, value)``.

    Aggregate while wide, then melt: the shuffle carries one row per group, not eight.
    """
    fields = []
    for i, (name, value) in enumerate(values):
        parts = [F.lit(name).alias(name_col), value.alias(value_col)]
        if order_col:
            parts.insert(0, F.lit(i).alias(order_col))
        fields.append(F.struct(*parts))
    return df.select(*[F.col(k) for k in keep], F.inline(F.array(*fields)))


def ranks_in_row(values: Sequence[Column]) -> list[Column]:
    """1-based descending rank of each value among the row's values; ties by position.

    A pure expression, so ranking eight categories needs no window over the frame.
    """
    ranks = []
    for i, vi in enumerate(values):
        beats = [F.when((vj > vi) | ((vj == vi) & F.lit(j < i)), 1).otherwise(0)
                 for j, vj in enumerate(values) if j != i]
        ranks.append(sum(beats[1:], beats[0]) + F.lit(1) if beats else F.lit(1))
    return ranks


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Planned as a distributed partial top-k (``TakeOrderedAndProject``): each task keeps
    its best ``k`` rows and only those reach the final merge.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank.

    Spark applies a partial per-group limit before the shuffle, so a group holding a
    large share of all rows still sends only ``k`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def catalog_frame(spark, categories=None) -> DataFrame:
    """The catalog as a small table ``(ord, category, unit_price, label)``."""
    cats = resolve_categories(categories)
    rows = [(CATEGORY_ORDER[c.name], c.name, c.unit_price, c.label) for c in cats]
    return spark.createDataFrame(
        rows, "ord INT, category STRING, unit_price DOUBLE, label STRING")
