"""Fragments for the reference SQL (DuckDB) that each report keeps beside its operator.

The reference SQL restates each report over the raw tables, independently of the
Spark plan, so tests can compare the two.
"""

from __future__ import annotations

from rxlens.catalog import CATEGORIES

NAMES = [c.name for c in CATEGORIES]

# The catalog as rows (ord, category, unit_price, label).
CATALOG_ROWS_SQL = "(VALUES " + ", ".join(
    f"({i}, '{c.name}', {c.unit_price}, '{c.label}')" for i, c in enumerate(CATEGORIES)
) + ") AS catalog(ord, category, unit_price, label)"

# Monday-first weekdays as rows (day_index, day).
WEEK_ROWS_SQL = ("(VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), "
                 "(4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) AS week(day_index, day)")


def unit_sums_sql(names=None) -> str:
    """``COALESCE(SUM(c), 0) AS c`` for each category."""
    return ", ".join(f"COALESCE(SUM({n}), 0) AS {n}" for n in (names or NAMES))


def unpivot_sql(source: str, value: str = "units", names=None) -> str:
    """Long form ``(..., category, value)`` of a wide relation with one column per category."""
    cols = ", ".join(names or NAMES)
    return f"(UNPIVOT ({source}) ON {cols} INTO NAME category VALUE {value})"


def total_sql(names=None, prefix: str = "") -> str:
    return " + ".join(f"{prefix}{n}" for n in (names or NAMES))


def arg_max_sql(keys: str, long_source: str) -> str:
    """Per key group, the category with the largest units; ties to catalog order."""
    part = f"PARTITION BY {keys} " if keys else ""
    return (f"(SELECT * FROM (SELECT l.*, row_number() OVER ({part}ORDER BY units DESC, ord) "
            f"AS _r FROM {long_source} l JOIN {CATALOG_ROWS_SQL} USING (category)) "
            f"WHERE _r = 1)")
