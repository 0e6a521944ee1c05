"""Exact time arithmetic on zone-less timestamps.

Funnel durations are milliseconds between two ``TIMESTAMP_NTZ`` values.  The
exact time of ``t`` in milliseconds is E(t) = (microseconds since
1970-01-01 00:00) / 1000, a fraction, and rounding goes to the nearest
integer with ties away from zero.  All arithmetic stays in integers and
decimals: the difference of two NTZ values is an exact day-time interval
(no session time zone, so no daylight-saving hour appears), its decimal
seconds are exact to the microsecond, and ``round`` on a decimal rounds
half away from zero.  Doubles are never involved.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MILLI = Decimal("0.001")


def wall_clock(moment: dt.datetime) -> Column:
    """A zone-less timestamp constant; neither the machine's nor the session's time zone shifts it."""
    return F.expr(f"TIMESTAMP_NTZ'{moment:%Y-%m-%d %H:%M:%S.%f}'")


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return ((end - start).cast("decimal(20,6)") * F.lit(1000000)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Exact microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return micros_between(F.expr(_EPOCH_NTZ), ts)


def round_micros_to_millis(micros: Column) -> Column:
    """round(micros / 1000), ties away from zero, as a long."""
    return F.round(micros.cast("decimal(30,0)") * F.lit(_MILLI), 0).cast("long")


def clamped_millis_between(start: Column, end: Column) -> Column:
    """max(round(E(end) - E(start)), 0); 0 when either side is NULL (greatest skips NULL)."""
    return F.greatest(round_micros_to_millis(micros_between(start, end)), F.lit(0).cast("long"))


def clamped_rounded_endpoints(start: Column, end: Column) -> Column:
    """max(round(E(end)) - round(E(start)), 0): each endpoint rounded first.

    Differs from ``clamped_millis_between`` by up to 1 ms: .000400 s to
    .000600 s of one second gives 1 here and 0 there.  0 when either is NULL.
    """
    diff = round_micros_to_millis(epoch_micros(end)) - round_micros_to_millis(epoch_micros(start))
    return F.greatest(diff, F.lit(0).cast("long"))


def day_of(ts: Column) -> Column:
    """Calendar day of a zone-less timestamp; NULL stays NULL."""
    return F.to_date(ts)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day`` (ISO weeks)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def _whole_units_toward_zero(start: Column, end: Column, unit_micros: int) -> Column:
    micros = micros_between(start, end)
    size = F.lit(unit_micros)
    magnitude = F.abs(micros)
    units = ((magnitude - F.pmod(magnitude, size)).cast("decimal(30,0)") / size).cast("long")
    return F.when(micros >= 0, units).otherwise(-units)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded toward zero."""
    return _whole_units_toward_zero(start, end, 3600000000)


def whole_days_toward_zero(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward zero (negative if end is first)."""
    return _whole_units_toward_zero(start, end, 86400000000)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (end >= start)."""
    micros = micros_between(start, end)
    return ((micros - F.pmod(micros, F.lit(86400000000))).cast("decimal(30,0)")
            / F.lit(86400000000)).cast("long")
