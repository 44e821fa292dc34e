"""Fund balance reports: balance histories, revisions and year-end accuracy.

Balances are stocks: a period's value is its last month, never a sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.calendar import month_name
from ..functions.columns import C
from ..model import (CONSOLIDATED_CASH, FUND_BALANCE, FUND_COLUMNS, GENERAL_FUND, MAIN_FUNDS,
                     as_of as to_as_of)
from ..operators import vintages as V

TRAN_FREE_SERIES = {
    "General Fund (No TRAN)": "general_fund_no_tran",
    "Consolidated Cash (No TRAN)": "consolidated_cash_no_tran",
}


def _fund_order(funds=MAIN_FUNDS) -> Column:
    return F.array_position(F.array(*[F.lit(f) for f in funds]), C.name).cast("int")


def to_long(wide: DataFrame, series: dict[str, str], value: str) -> DataFrame:
    """Wide fund columns to (entity_id, name, fiscal_year, value) rows, NULL values dropped."""
    long = wide.unpivot(["entity_id", "fiscal_year"], list(series.values()), "column", value)
    names = F.create_map(*[x for n, c in series.items() for x in (F.lit(c), F.lit(n))])
    return (long.where(F.col(value).isNotNull())
            .select("entity_id", names[C.column].alias("name"), "fiscal_year", value))


def historical_annual_balance_changes(balances: DataFrame) -> DataFrame:
    """Year-over-year change of each fund's end-of-quarter balance, in long form.

    ``balances`` is ``historical_balance_by_quarter``.  Only exactly consecutive
    years are compared, and missing changes are left out.
    """
    long = balances.unpivot(["entity_id", "fiscal_year"], list(FUND_COLUMNS.values()),
                            "column", "balance")
    names = F.create_map(*[x for n, c in FUND_COLUMNS.items() for x in (F.lit(c), F.lit(n))])
    previous = (Window.partitionBy("entity_id", "column").orderBy("fiscal_year")
                .rangeBetween(-1, -1))
    change = C.balance - F.max("balance").over(previous)
    return (long.select("entity_id", names[C.column].alias("name"), "fiscal_year",
                        change.alias("change"))
            .where(C.change.isNotNull()))


def _quarter_revision(ledger: DataFrame, as_of, month) -> DataFrame:
    v = to_as_of(as_of)
    if v.quarter == 1:
        raise ValueError("the preceding report of a Q1 belongs to another fiscal year; "
                         "this revision is defined for Q2-Q4 only")
    rows = ledger.where((C.kind == FUND_BALANCE) & C.name.isin(*MAIN_FUNDS)
                        & (C.fiscal_month == month(v)))
    return (V.compare_to_last_quarter(rows, v)
            .where(C.current_amount.isNotNull() | C.prior_amount.isNotNull())
            .select("entity_id", "name", "current_amount", "prior_amount", "change",
                    _fund_order().alias("sort_order")))


def actual_balance_vs_last_quarters_projection(ledger: DataFrame, as_of) -> DataFrame:
    """Each main fund's actual balance at the end of quarter Q against last quarter's projection."""
    return _quarter_revision(ledger, as_of, lambda v: v.last_actual_month)


def change_in_eoy_balance_projection(ledger: DataFrame, as_of) -> DataFrame:
    """Revision of each main fund's projected June balance since the preceding report."""
    return _quarter_revision(ledger, as_of, lambda v: 12)


def historical_eoq_balances(balances: DataFrame) -> DataFrame:
    """``historical_balance_by_quarter`` in long form: entity, fund, year, balance."""
    return to_long(balances, {n: c for n, c in FUND_COLUMNS.items()}, "balance")


def historical_eoq_balances_without_tran(balances: DataFrame) -> DataFrame:
    """``balances_excluding_tran`` in long form, with the two borrowing-free series."""
    return to_long(balances, {**FUND_COLUMNS, **TRAN_FREE_SERIES}, "balance")


def this_year_vs_last_year(ledger: DataFrame, as_of) -> DataFrame:
    """Monthly General Fund and Consolidated Cash balances against last year's final report."""
    v = to_as_of(as_of)
    rows = ledger.where((C.kind == FUND_BALANCE) & C.name.isin(CONSOLIDATED_CASH, GENERAL_FUND))
    eoq = v.last_actual_month
    return (V.compare_to_last_year(rows, v)
            .select("entity_id", "name", "fiscal_month",
                    month_name(C.fiscal_month).alias("month_name"),
                    "current_amount", "prior_amount",
                    (C.fiscal_month <= eoq).alias("is_actual"),
                    (C.fiscal_month >= eoq).alias("in_projected_segment")))


def historical_accuracy_of_eoy_projection(accuracy: DataFrame) -> DataFrame:
    """Year-end error of the quarter-Q projection, split into higher and lower parts.

    ``accuracy`` is ``annual_projection_accuracy`` of kind Fund Balance.  A
    missing error counts 0 in both parts while ``error`` stays NULL.
    """
    e = C.error
    return (accuracy.where(C.name.isin(GENERAL_FUND, CONSOLIDATED_CASH))
            .select("entity_id", "name", "fiscal_year", "error",
                    F.when(e >= 0, e).otherwise(F.lit(0.0)).alias("actual_higher"),
                    F.when(e < 0, e).otherwise(F.lit(0.0)).alias("actual_lower")))
