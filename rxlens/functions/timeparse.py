"""Parse till sale times typed in mixed formats into TIMESTAMP_NTZ.

The text is trimmed and read by the first of these forms that matches the whole string
and names a real instant (month, day and hour may have one or two digits):

1. ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd`` (midnight)
2. ``M/d/yyyy H:mm:ss``, ``M/d/yyyy H:mm`` or ``M/d/yyyy`` (midnight), month first
3. ``d/M/yyyy H:mm``, day first, tried only when the month-first reading is impossible

Anything else, an impossible date (``2023-02-30``) or a null gives NULL.

The common padded form ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) is read from fixed
positions by generated code. Every other text goes the general way: each form is a
finite set of *shapes* (the text with every digit replaced by ``9``), so a row is
classified by one ``translate`` and a hash-set lookup; the text is split once and read
inside a one-element lambda, so the split and shape are computed once per row however
often the forms refer to them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_OR_TWO = ("9", "99")


def _iso_shapes() -> list[str]:
    shapes = []
    for m, d in product(_ONE_OR_TWO, repeat=2):
        date = f"9999-{m}-{d}"
        shapes.append(date)
        shapes += [f"{date}{sep}{h}:99:99" for sep in (" ", "T") for h in _ONE_OR_TWO]
    return shapes


def _month_first_shapes() -> list[str]:
    shapes = []
    for m, d in product(_ONE_OR_TWO, repeat=2):
        date = f"{m}/{d}/9999"
        shapes.append(date)
        for h in _ONE_OR_TWO:
            shapes += [f"{date} {h}:99", f"{date} {h}:99:99"]
    return shapes


def _day_first_shapes() -> list[str]:
    return [f"{d}/{m}/9999 {h}:99" for d, m, h in product(_ONE_OR_TWO, repeat=3)]


ISO_SHAPES = _iso_shapes()
MONTH_FIRST_SHAPES = _month_first_shapes()
DAY_FIRST_SHAPES = _day_first_shapes()


def _instant(year: Column, month: Column, day: Column, hour: Column, minute: Column,
             second: Column) -> Column:
    hour, minute, second = (F.coalesce(c, F.lit(0)) for c in (hour, minute, second))
    # try_ gives NULL for impossible dates and hours; a second of 60 would roll over.
    return F.when((year >= 1) & (second < 60),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _read(packed: Column) -> Column:
    shape, parts = packed["shape"], packed["parts"]

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    iso = F.when(shape.isin(ISO_SHAPES),
                 _instant(part(1), part(2), part(3), part(4), part(5), part(6)))
    month_first = F.when(shape.isin(MONTH_FIRST_SHAPES),
                         _instant(part(3), part(1), part(2), part(4), part(5), part(6)))
    day_first = F.when(shape.isin(DAY_FIRST_SHAPES),
                       _instant(part(3), part(2), part(1), part(4), part(5), F.lit(0)))
    return F.coalesce(iso, month_first, day_first)


# The padded ISO form, read from fixed positions.
PADDED_ISO = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$"


def _padded_iso(trimmed: Column) -> Column:
    def field(start: int, length: int) -> Column:
        return F.substring(trimmed, start, length).try_cast("int")

    return _instant(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2),
                    field(18, 2))


def parse_sale_time(text: Column | str) -> Column:
    """Read a sale time column of mixed text formats as TIMESTAMP_NTZ (NULL if unreadable)."""
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    packed = F.struct(
        F.translate(trimmed, "0123456789", "9999999999").alias("shape"),
        F.split(F.translate(trimmed, "-/:T", "    "), " ").alias("parts"))
    general = F.transform(F.array(packed), _read)[0]
    return F.when(trimmed.rlike(PADDED_ISO), _padded_iso(trimmed)).otherwise(general)


# The day-first form: day, month, year, hour, minute.
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d\d)$"


def read_day_first(text: Column) -> Column:
    """Read a text of the form ``d/M/yyyy H:mm`` day first, whether or not it fits month first too; NULL for all others."""
    trimmed = F.trim(text)
    field = lambda k: F.regexp_extract(trimmed, DAY_FIRST, k).try_cast("int")
    return F.when(trimmed.rlike(DAY_FIRST), _instant(field(3), field(2), field(1), field(4), field(5), F.lit(0)))
