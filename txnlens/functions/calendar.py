"""Event-time parsing and calendar columns, independent of the session time zone.

The source delivers event time as text ``yyyy-MM-dd HH:mm:ss`` without a zone.  Parsing it
through a zoned timestamp would shift wall-clock times that fall into a daylight-saving
gap of the session zone, so the text is checked against the exact layout and the parts
are assembled with ``try_make_timestamp_ntz``, which yields null for impossible dates
such as ``2024-02-30`` or hour 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.functions.text import short_label
from txnlens.schema import MONTHS, WEEKDAYS

EVENT_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_event_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; anything else gives null."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    well_formed = text.rlike(EVENT_TIME_LAYOUT) & (part(18, 2) < 60)
    return F.when(
        well_formed,
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def month_name(ts: Column) -> Column:
    """Full English month name (``July``) of a timestamp; null for null."""
    return F.date_format(ts, "MMMM")


def month_number(ts: Column) -> Column:
    return F.month(ts)


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def month_short(month: Column) -> Column:
    """First three letters of a month name (``Jul``)."""
    return short_label(month, 3)


def month_num_from_name(name: Column, default: int | None = 1) -> Column:
    """Month number of a full English month name; unknown names give ``default``."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    code = lookup[name]
    return code if default is None else F.coalesce(code, F.lit(default))


def weekday_order(name: Column) -> Column:
    """1 for Monday .. 7 for Sunday; other text gives null."""
    lookup = F.create_map(*[x for i, d in enumerate(WEEKDAYS) for x in (F.lit(d), F.lit(i + 1))])
    return lookup[name]


def day_type(is_weekend: Column) -> Column:
    """``Weekend`` when the delivered weekend flag is 1, else ``Weekday`` (null included)."""
    return F.when(is_weekend == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))
