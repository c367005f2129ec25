"""Small column expressions that fix one rule each, so every operator applies it alike."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL: a missing measurement, never a number larger than all others."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips nulls and gives 0 when nothing remains."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def arg_max_category(values: Mapping[str, Column] | Sequence[tuple[str, Column]]) -> Column:
    """Struct ``(name, value)`` of the largest value; ties go to the earlier entry.

    ``values`` maps category names, in catalog order, to non-null numeric columns.
    """
    items = list(values.items()) if isinstance(values, Mapping) else list(values)
    candidates = [
        F.struct((-v).alias("key"), F.lit(i).alias("ord"), F.lit(name).alias("name"),
                 v.alias("value"))
        for i, (name, v) in enumerate(items)
    ]
    best = F.array_min(F.array(*candidates))
    return F.struct(best["name"].alias("name"), best["value"].alias("value"))


def round_half_even(col: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, exact halves to the even neighbour (12.25 -> 12.2)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def month_text(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def weekday_index(ts: Column) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(ts)


def day_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(ts, "EEEE")


def month_name(month: Column) -> Column:
    """Full English name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def weekday_name_of_index(index: Column) -> Column:
    """Full English weekday name of an index Monday 0 to Sunday 6."""
    # 2024-01-01 is a Monday.
    return F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), index), "EEEE")


def season(ts: Column) -> Column:
    """Meteorological season of the month: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer."""
    m = F.month(ts)
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .otherwise("Fall"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)
