"""Category-level figures: totals, ranks, price breakdown, correlation and growth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import resolve_categories
from rxlens.functions.expressions import month_text
from rxlens.operators.common import ranks_in_row, to_long, unit_sums
from rxlens.session import stored
from rxlens.sources.ingest import SALES_CTE
from rxlens.sqlparts import CATALOG_ROWS_SQL, NAMES, unit_sums_sql, unpivot_sql


def category_totals(sales: DataFrame, categories=None) -> DataFrame:
    """Units per category with rank 1.. by units descending, ties by catalog order."""
    cats = resolve_categories(categories)
    wide = sales.agg(*unit_sums(cats))
    ranks = ranks_in_row([F.col(c.name) for c in cats])
    return to_long(wide, [], [(c.name, F.struct(F.col(c.name).alias("units"),
                                                 r.cast("int").alias("rank")))
                              for c, r in zip(cats, ranks)], value_col="v"
                   ).select("category", "v.units", "v.rank")


def cost_breakdown(sales: DataFrame, categories=None) -> DataFrame:
    """Units, list price and units x price per category, regardless of row totals."""
    cats = resolve_categories(categories)
    wide = sales.agg(*unit_sums(cats))
    long = to_long(wide, [], [(c.name, F.struct(F.col(c.name).alias("units"),
                                                 F.lit(c.unit_price).alias("unit_price")))
                              for c in cats], value_col="v")
    return long.select("category", "v.units", "v.unit_price",
                       (F.col("v.units") * F.col("v.unit_price")).alias("total_cost"))


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every pair of columns, from the rows where both have a value: their number, both means and the co-moments.

    A task merges its batches as it goes and sends one row per pair. Entry (a, b) of each matrix tells about column a
    in the rows where b has a value too.
    """
    n = mean = spread = together = None
    for batch in batches:
        x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1).astype(float)
        has = ~np.isnan(x)
        live, shift = has.astype(float), np.where(has.any(0), np.where(has, x, 0).sum(0) / np.maximum(has.sum(0), 1), 0)
        x = np.where(has, x - shift, 0)
        count, total = live.T @ live, x.T @ live
        own = total / np.maximum(count, 1)
        square, product = (x * x).T @ live - total * own, x.T @ x - total * own.T
        own = own + shift[:, None]
        if n is None:
            n, mean, spread, together = count, own, square, product
            continue
        both, step = np.maximum(n + count, 1), own - mean
        spread = spread + square + step * step * n * count / both
        together = together + product + step * step.T * n * count / both
        mean, n = np.where(n > 0, mean + step * count / both, own), n + count
    if n is not None:
        a, b = np.triu_indices(len(n))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, n[a, b], mean[a, b], mean[b, a], spread[a, b], spread[b, a], together[a, b])],
                                         ["a", "b", "n", "mx", "my", "sxx", "syy", "sxy"])


def category_correlation(sales: DataFrame, categories=None) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of category unit columns.

    Each pair uses the rows where both values are present. The result is NULL with fewer
    than two such rows or a constant column. Every task computes the co-moments of all pairs
    for its rows; these are then merged about the common means.
    """
    cats = [c.name for c in resolve_categories(categories)]
    parts = stored(sales.select(*cats).mapInArrow(
        _co_moments, "a long, b long, n double, mx double, my double, sxx double, syy double, sxy double").where("n > 0"), "co-moments")
    means = parts.groupBy("a", "b").agg(*[(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(f"all_{m}") for m in ("mx", "my")])
    dx, dy = F.col("mx") - F.col("all_mx"), F.col("my") - F.col("all_my")
    # One row for each pair of categories: a bounded broadcast.
    moments = parts.join(F.broadcast(means), ["a", "b"]).groupBy("a", "b").agg(
        F.sum(F.col("sxx") + F.col("n") * dx * dx).alias("sxx"), F.sum(F.col("syy") + F.col("n") * dy * dy).alias("syy"),
        F.sum(F.col("sxy") + F.col("n") * dx * dy).alias("sxy"))

    def varies(c: str):
        # A spread counts only when positive and finite (NaN sorts above every number).
        return (F.col(c) > 0) & ~F.isnan(F.col(c))

    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    corr = F.when(varies("sxx") & varies("syy") & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    cells = [F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"),
                      *[F.lit(i).cast("long").alias(n) for i, n in zip(sorted((cats.index(a), cats.index(b))), "ab", strict=True)])
             for a in cats for b in cats]
    grid = sales.sparkSession.range(1).select(F.inline(F.array(*cells)))
    return grid.join(moments, ["a", "b"], "left").select("category_a", "category_b", corr.alias("corr"))


def category_growth(sales: DataFrame, categories=None) -> DataFrame:
    """Percent change in units from the first to the last month with rows, per category.

    0 with fewer than two months or first-month units <= 0.
    """
    cats = resolve_categories(categories)
    monthly = sales.groupBy(month_text(F.col("datum")).alias("month")).agg(*unit_sums(cats))
    first = F.min_by(F.struct(*[c.name for c in cats]), F.col("month"))
    last = F.max_by(F.struct(*[c.name for c in cats]), F.col("month"))
    edges = monthly.agg(first.alias("first"), last.alias("last"),
                        F.count(F.lit(1)).alias("months"))
    values = []
    for c in cats:
        f, l = F.col("first")[c.name], F.col("last")[c.name]
        g = (F.when((F.col("months") >= 2) & (f > 0), F.lit(100.0) * (l - f) / f)
             .otherwise(F.lit(0.0)))
        values.append((c.name, F.struct(f.alias("first_units"), l.alias("last_units"),
                                        g.alias("growth_pct"))))
    return to_long(edges, [], values, value_col="v").select(
        "category", "v.first_units", "v.last_units", "v.growth_pct")


_TOTALS = unpivot_sql(f"SELECT {unit_sums_sql()} FROM sales")

# Reference SQL: units per category, ranked.
CATEGORY_TOTALS_SQL = SALES_CTE + f"""
SELECT category, units, CAST(row_number() OVER (ORDER BY units DESC, ord) AS INTEGER) AS rank
FROM {_TOTALS} JOIN {CATALOG_ROWS_SQL} USING (category)"""

# Reference SQL: units, list price and list-price revenue per category.
COST_BREAKDOWN_SQL = SALES_CTE + f"""
SELECT category, units, unit_price, units * unit_price AS total_cost
FROM {_TOTALS} JOIN {CATALOG_ROWS_SQL} USING (category)"""


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
            f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / "
            f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END")


# Reference SQL: Pearson correlation of every ordered pair of categories.
CATEGORY_CORRELATION_SQL = SALES_CTE + ", m AS (SELECT " + ", ".join(
    f"{_corr_sql(a, b)} AS c_{i}_{j}" for i, a in enumerate(NAMES) for j, b in enumerate(NAMES)
) + " FROM sales)\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS category_a, '{b}' AS category_b, c_{i}_{j} AS corr FROM m"
    for i, a in enumerate(NAMES) for j, b in enumerate(NAMES))

# Reference SQL: growth from the first to the last month with rows.
CATEGORY_GROWTH_SQL = SALES_CTE + f""",
monthly AS (SELECT month, category, units FROM {unpivot_sql(
    f"SELECT strftime(datum, '%Y-%m') AS month, {unit_sums_sql()} FROM sales GROUP BY 1")}),
edges AS (SELECT MIN(month) AS first_m, MAX(month) AS last_m, COUNT(DISTINCT month) AS n
          FROM monthly)
SELECT f.category, f.units AS first_units, l.units AS last_units,
  CASE WHEN n >= 2 AND f.units > 0 THEN 100.0 * (l.units - f.units) / f.units ELSE 0.0 END
    AS growth_pct
FROM edges JOIN monthly f ON f.month = first_m JOIN monthly l
  ON l.month = last_m AND l.category = f.category"""
