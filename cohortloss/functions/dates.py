"""Calendar arithmetic on month grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(later: Column, earlier: Column) -> Column:
    """Calendar months between two dates, ignoring the day: 12*dYear + dMonth."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def plus_months(date: Column, months: Column | int) -> Column:
    """``date`` plus whole months, the day clamped to the month end."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.add_months(date, m.cast("int"))


def quarter_start(date: Column) -> Column:
    """First day of the calendar quarter containing ``date``."""
    return F.trunc(date, "quarter")


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_range(first: Column, last: Column) -> Column:
    """Array of integers first..last, empty when last < first."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
