"""Fiscal-calendar column expressions.

Fiscal years run July to June and are named for the year in which they end;
fiscal month 1 is July and 12 is June.  Everything here is a native Column
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..model import FISCAL_MONTH_NAMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_month_of(calendar_month) -> Column:
    """Fiscal month of a calendar month: July is 1, June is 12."""
    return (_col(calendar_month) + 5) % 12 + 1


def calendar_month_of(fiscal_month) -> Column:
    """Calendar month of a fiscal month (the same shift, it is its own inverse)."""
    return (_col(fiscal_month) + 5) % 12 + 1


def calendar_year_of(fiscal_year, fiscal_month) -> Column:
    """Calendar year of a fiscal month: the previous year for July-December."""
    return F.when(_col(fiscal_month) <= 6, _col(fiscal_year) - 1).otherwise(_col(fiscal_year))


def month_name(fiscal_month) -> Column:
    """Three-letter English month name of a fiscal month (Jul ... Jun)."""
    return F.element_at(F.array(*[F.lit(m) for m in FISCAL_MONTH_NAMES]), _col(fiscal_month))


def month_quarter(fiscal_month) -> Column:
    """The fiscal quarter a month falls in (not the quarter of the report)."""
    return F.floor((_col(fiscal_month) + 2) / 3).cast("int")


def is_quarter_end(fiscal_month) -> Column:
    return _col(fiscal_month) % 3 == 0


def month_end(fiscal_year, fiscal_month) -> Column:
    """Last day of the calendar month of a fiscal month."""
    return F.last_day(F.make_date(calendar_year_of(fiscal_year, fiscal_month),
                                  calendar_month_of(fiscal_month), F.lit(1)))


def month_label(date) -> Column:
    """Two-digit month, slash, two-digit year: '07/19'."""
    return F.date_format(_col(date), "MM/yy")


def quarter_end(fiscal_year, quarter) -> Column:
    """Last day of a report's quarter (Q1 ends September 30 of the previous calendar year)."""
    return month_end(fiscal_year, _col(quarter) * 3)


def with_fiscal_calendar(ledger: DataFrame) -> DataFrame:
    """Ledger key plus calendar month and year, month name, month's quarter and quarter end."""
    fm = F.col("fiscal_month")
    return ledger.select(
        "entity_id", "fiscal_year", "quarter", "kind", "name", "fiscal_month",
        calendar_month_of(fm).alias("calendar_month"),
        calendar_year_of("fiscal_year", fm).alias("calendar_year"),
        month_name(fm).alias("month_name"),
        month_quarter(fm).alias("month_quarter"),
        is_quarter_end(fm).alias("is_quarter_end"))


def with_month_end(ledger: DataFrame) -> DataFrame:
    """Ledger key plus the month-end date and its short label."""
    end = month_end("fiscal_year", "fiscal_month")
    return ledger.select(
        "entity_id", "fiscal_year", "quarter", "kind", "name", "fiscal_month",
        end.alias("month_end"), month_label(end).alias("month_label"))


def with_actual_flags(ledger: DataFrame) -> DataFrame:
    """Ledger rows with is_actual and the drawing segment in_projected_segment.

    The projected segment starts at the last actual month, so both flags hold
    there; a Q4 vintage is all actual and only June is in the segment.
    """
    last_actual = F.col("quarter") * 3
    return ledger.select(
        "entity_id", "fiscal_year", "quarter", "kind", "name", "fiscal_month", "amount",
        (F.col("fiscal_month") <= last_actual).alias("is_actual"),
        (F.col("fiscal_month") >= last_actual).alias("in_projected_segment"))
