"""Vintage comparisons and roll-ups over the ledger.

Every operator takes a ledger DataFrame (see :mod:`vintage_ledger.sources.ledger`)
and an as-of vintage, and works for all entities at once.  Vintages are lined
up by *conditional aggregation*: the rows of the vintages involved are grouped
once on the common key and each vintage's value is picked with
``max(when(vintage, amount))``.  Compared with a full outer join of two
filtered copies, this reads the ledger once, aggregates partially before the
shuffle and costs a single exchange.  Year-over-year steps fan each row out
to the years it serves (its own year and, as a base, the next one) and
aggregate once, instead of a self join or a window over a gap-prone series.

Vintages after the as-of vintage are filtered out before any aggregation, so
later filings never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.columns import C
from ..model import (BALANCE_SHEET, FLOW_KINDS, FUND_BALANCE, FUND_COLUMNS, STOCK_KINDS, TRAN,
                     AsOf, as_of as to_as_of)



def vintage_is(v: AsOf) -> Column:
    return (C.fiscal_year == v.year) & (C.quarter == v.quarter)


def not_after(v: AsOf) -> Column:
    """Vintages published no later than ``v``."""
    return (C.fiscal_year < v.year) | ((C.fiscal_year == v.year) & (C.quarter <= v.quarter))


def sum_or_zero(value: Column) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def compare_vintages(ledger: DataFrame, current: AsOf, prior: AsOf) -> DataFrame:
    """Each ledger value of ``current`` beside ``prior``'s for the same line and month.

    Rows present in only one vintage are kept with the other amount NULL.
    Columns: entity_id, kind, name, fiscal_month, current_amount, prior_amount, change.
    """
    is_current = vintage_is(current)
    both = ledger.where(is_current | vintage_is(prior))
    return (both.groupBy("entity_id", "kind", "name", "fiscal_month")
            .agg(F.max(F.when(is_current, C.amount)).alias("current_amount"),
                 F.max(F.when(~is_current, C.amount)).alias("prior_amount"))
            .withColumn("change", C.current_amount - C.prior_amount))


def compare_to_last_quarter(ledger: DataFrame, as_of) -> DataFrame:
    """This vintage against the preceding one (last year's Q4 when as_of is a Q1)."""
    v = to_as_of(as_of)
    return compare_vintages(ledger, v, v.prior)


def compare_to_last_year(ledger: DataFrame, as_of) -> DataFrame:
    """This vintage against last year's final (Q4) report."""
    v = to_as_of(as_of)
    return compare_vintages(ledger, v, v.last_year_final)


def annual_vintages(v: AsOf) -> Column:
    """Final reports of the years before ``v.year`` and the as-of report itself."""
    return ((C.fiscal_year < v.year) & (C.quarter == 4)) | vintage_is(v)


def annual_general_fund_totals(ledger: DataFrame, as_of) -> DataFrame:
    """Annual total of every revenue and spending line per entity and fiscal year.

    Past years use their final report, the as-of year the as-of report with
    its projected months.  A total line is an ordinary name, never added to
    the others.  Columns: entity_id, fiscal_year, kind, name, total.
    """
    v = to_as_of(as_of)
    return (ledger.where(C.kind.isin(*FLOW_KINDS) & annual_vintages(v))
            .groupBy("entity_id", "fiscal_year", "kind", "name")
            .agg(sum_or_zero(C.amount).alias("total")))


def _fund_values(month: int) -> list[Column]:
    return [F.max(F.when((C.name == fund) & (C.fiscal_month == month), C.amount)).alias(column)
            for fund, column in FUND_COLUMNS.items()]


def historical_balance_by_quarter(ledger: DataFrame, as_of) -> DataFrame:
    """Each main fund's balance at the end of quarter Q, in every year up to the as-of year.

    Uses the quarter-Q report of each year (the end of the as-of quarter, not
    the year end).  Columns: entity_id, fiscal_year and one per main fund.
    """
    v = to_as_of(as_of)
    rows = C.kind == FUND_BALANCE
    return (ledger.where(rows & (C.quarter == v.quarter) & (C.fiscal_year <= v.year))
            .groupBy("entity_id", "fiscal_year")
            .agg(*_fund_values(v.last_actual_month)))


def balances_excluding_tran(ledger: DataFrame, as_of) -> DataFrame:
    """End-of-quarter balances with and without the short-term borrowing still held.

    The borrowing still held at the end of quarter Q is the signed sum of the
    TRAN flows of months 1 to 3Q of the same report (NULL counted as 0); it is
    subtracted from the General Fund and from Consolidated Cash.
    """
    v = to_as_of(as_of)
    eoq = v.last_actual_month
    is_tran = (C.kind == BALANCE_SHEET) & (C.name == TRAN)
    rows = ledger.where((C.quarter == v.quarter) & (C.fiscal_year <= v.year)
                        & ((C.kind == FUND_BALANCE) | (is_tran & (C.fiscal_month <= eoq))))
    held = sum_or_zero(F.when(is_tran, F.coalesce(C.amount, F.lit(0.0))))
    return (rows.groupBy("entity_id", "fiscal_year")
            .agg(*_fund_values(eoq), held.alias("tran_held"),
                 F.count(F.when(C.kind == FUND_BALANCE, 1)).alias("fund_rows"))
            .where(C.fund_rows > 0)
            .select("entity_id", "fiscal_year", *FUND_COLUMNS.values(),
                    (C.general_fund - C.tran_held).alias("general_fund_no_tran"),
                    (C.consolidated_cash - C.tran_held)
                    .alias("consolidated_cash_no_tran")))


def annual_value(kind: str, rows: Column) -> Column:
    """Annual value of a line over the rows selected by ``rows``.

    Stocks (fund balances, balance-sheet lines) take the June amount, flows
    the sum of the non-NULL monthly amounts, 0 when all are NULL.
    """
    if kind in STOCK_KINDS:
        return F.max(F.when(rows & (C.fiscal_month == 12), C.amount))
    return sum_or_zero(F.when(rows, C.amount))


def annual_projection_accuracy(ledger: DataFrame, as_of, kind: str = FUND_BALANCE) -> DataFrame:
    """Year-end actual minus the quarter-Q projection of it, per entity, year and line.

    Years count when both the quarter-Q and the final report have the line;
    the as-of year counts only when the as-of report is itself final.
    Columns: entity_id, fiscal_year, name, projected, actual, error.
    """
    v = to_as_of(as_of)
    years = (C.fiscal_year < v.year) | ((C.fiscal_year == v.year) & F.lit(v.quarter == 4))
    is_q, is_final = C.quarter == v.quarter, C.quarter == 4
    rows = ledger.where((C.kind == kind) & years & C.quarter.isin(v.quarter, 4))
    return (rows.groupBy("entity_id", "fiscal_year", "name")
            .agg(annual_value(kind, is_q).alias("projected"),
                 annual_value(kind, is_final).alias("actual"),
                 F.count(F.when(is_q, 1)).alias("q_rows"),
                 F.count(F.when(is_final, 1)).alias("final_rows"))
            .where((C.q_rows > 0) & (C.final_rows > 0))
            .select("entity_id", "fiscal_year", "name", "projected", "actual",
                    (C.actual - C.projected).alias("error")))


def actual_vs_projected_changes(ledger: DataFrame, as_of) -> DataFrame:
    """Projected and actual year-over-year change of every revenue and spending line.

    With T(y, q) the twelve-month total of a line in report (y, q):
    projected_change = T(y, Q) - T(y-1, 4) and actual_change = T(y, 4) - T(y-1, 4),
    the latter NULL while year y's final report is not yet published at the
    as-of vintage.  Years without last year's final total give no row.

    Each ledger row is fanned out to the roles it plays (projection of its
    year, final of its year, base of the next year) and one aggregation
    forms all three totals.
    """
    v = to_as_of(as_of)
    rows = ledger.where(C.kind.isin(*FLOW_KINDS) & C.quarter.isin(v.quarter, 4)
                        & (C.fiscal_year <= v.year)
                        & not_after(v))
    roles = F.array_compact(F.array(
        F.when(C.quarter == v.quarter,
               F.struct(C.fiscal_year.alias("year"), F.lit("projected").alias("role"))),
        F.when(C.quarter == 4, F.struct(C.fiscal_year.alias("year"), F.lit("final").alias("role"))),
        F.when((C.quarter == 4) & (C.fiscal_year < v.year),
               F.struct((C.fiscal_year + 1).alias("year"), F.lit("base").alias("role")))))
    fanned = rows.select("entity_id", "kind", "name", "amount",
                         F.explode(roles).alias("r"))
    role = F.col("r.role")

    def total(name):
        return sum_or_zero(F.when(role == name, C.amount)), F.count(F.when(role == name, 1))

    (proj, n_proj), (final, n_final), (base, n_base) = map(total, ("projected", "final", "base"))
    return (fanned.groupBy("entity_id", "kind", "name", F.col("r.year").alias("fiscal_year"))
            .agg(proj.alias("t_projected"), n_proj.alias("n_projected"),
                 final.alias("t_final"), n_final.alias("n_final"),
                 base.alias("t_base"), n_base.alias("n_base"))
            .where((C.n_projected > 0) & (C.n_base > 0))
            .select("entity_id", "fiscal_year", "kind", "name",
                    (C.t_projected - C.t_base).alias("projected_change"),
                    F.when(C.n_final > 0, C.t_final - C.t_base)
                    .alias("actual_change")))
