"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablework.functions.columns import month_abbr

_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_LONG = (r"(?i)^(january|february|march|april|may|june|july|august|september|october|"
         r"november|december) [0-9]{1,2}, [0-9]{4}$")


def parse_mdy(text: Column) -> Column:
    """``M/D/YYYY`` (one- or two-digit month and day) after trimming; anything else is NULL.

    Impossible dates such as ``13/45/2019`` or ``2/30/2019`` give NULL instead of failing.
    """
    s = F.trim(text)
    return F.when(s.rlike(_MDY), F.try_to_date(s, "M/d/yyyy"))


def parse_long_date(text: Column) -> Column:
    """``Month D, YYYY`` with the full English month name, case ignored; else NULL."""
    s = F.trim(text)
    return F.when(s.rlike(_LONG), F.try_to_date(s, "MMMM d, yyyy"))


def parse_free_date(text: Column) -> Column:
    """Either ``M/D/YYYY`` or ``Month D, YYYY``; other text and impossible dates give NULL."""
    return F.coalesce(parse_mdy(text), parse_long_date(text))


def date_parts(d: Column) -> dict[str, Column]:
    """Year, month, English month abbreviation and ``YYYY-MM`` of a date (NULL stays NULL)."""
    return {"year": F.year(d), "month": F.month(d), "month_abbr": month_abbr(F.month(d)),
            "year_month": F.date_format(d, "yyyy-MM")}


def next_weekdays(last: Column, n: int) -> Column:
    """Array of ``struct(step, forecast_date)``: the ``n`` Monday-to-Friday dates after ``last``.

    Pure date arithmetic (no holidays): with ``w`` the weekday of ``last`` (Monday 0) clamped
    to Friday and ``j = w + h``, step ``h`` lands ``7 * (j div 5) + j mod 5 - w`` days later.
    A weekend start therefore begins on the next Monday.
    """
    steps = F.sequence(F.lit(1), F.lit(n))
    return F.transform(steps, lambda h: F.struct(
        h.alias("step"), weekday_after(last, h).alias("forecast_date")))


def weekday_after(last: Column, h: Column) -> Column:
    """The ``h``-th Monday-to-Friday date after ``last`` (``h`` >= 1), as in ``next_weekdays``."""
    w = F.least(F.weekday(last), F.lit(4))
    return F.date_add(last, (F.lit(7) * F.floor((w + h) / 5) + F.pmod(w + h, F.lit(5))
                             - F.weekday(last)).cast("int"))
