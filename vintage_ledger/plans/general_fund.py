"""General Fund reports: cash flows, borrowing, projections and revisions.

Each report is a DataFrame-to-DataFrame function over the ledger (and, for
the accrual report, the loaded accrual balances) for one as-of vintage, for
all entities at once.  Reports that line up vintages month by month build
their matrices in a single conditional aggregation straight from the ledger
rows, so that a report costs one shuffle after the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.calendar import month_end, month_label, month_name
from ..functions.columns import C
from ..model import (FLOW_KINDS, FUND_BALANCE, MONTH_SUFFIXES, REVENUE, REVISION_MATRIX_FUNDS,
                     SPENDING, TOTAL_DISBURSEMENTS, TOTAL_RECEIPTS, TRAN, AsOf,
                     as_of as to_as_of)
from ..operators import vintages as V

TOTAL_NAMES = (TOTAL_RECEIPTS, TOTAL_DISBURSEMENTS)


def _final_reports(last_year: int | None) -> Column:
    """Final reports of all years, or of those up to ``last_year``."""
    return C.quarter == 4 if last_year is None else (C.quarter == 4) & (C.fiscal_year <= last_year)


def historical_monthly_cash_flows(ledger: DataFrame, last_year: int | None = None) -> DataFrame:
    """Monthly total receipts beside total disbursements from every final (Q4) report.

    A month appears only where both total lines have a ledger row.  Ignores
    any as-of vintage: the whole history is charted, or its years up to ``last_year``.
    """
    rows = ledger.where(_final_reports(last_year) & C.kind.isin(*FLOW_KINDS) & C.name.isin(*TOTAL_NAMES))
    is_rev, is_exp = C.name == TOTAL_RECEIPTS, C.name == TOTAL_DISBURSEMENTS
    end = month_end("fiscal_year", "fiscal_month")
    return (rows.groupBy("entity_id", "fiscal_year", "fiscal_month")
            .agg(F.max(F.when(is_rev, C.amount)).alias("revenue"),
                 F.max(F.when(is_exp, C.amount)).alias("expenditures"),
                 F.count(F.when(is_rev, 1)).alias("n_rev"),
                 F.count(F.when(is_exp, 1)).alias("n_exp"))
            .where((C.n_rev > 0) & (C.n_exp > 0))
            .select("entity_id", end.alias("month_end"), month_label(end).alias("month_label"),
                    "fiscal_year", "revenue", "expenditures"))


def annual_tran(ledger: DataFrame, last_year: int | None = None) -> DataFrame:
    """Short-term borrowing per entity and year from the final reports, up to ``last_year`` if given.

    Borrowed is half the sum of the absolute TRAN flows, floored to whole
    millions, so a loan repaid within the year counts once and one not
    repaid is still halved.  Any NULL flow makes the year NULL.  The sum is
    rounded to 6 decimals before flooring so that the result does not depend
    on the order in which partitions add up.
    """
    rows = ledger.where(_final_reports(last_year) & (C.name == TRAN))
    halved = F.floor(F.round(F.sum(F.abs(C.amount)), 6) / 2).cast("long")
    return (rows.groupBy("entity_id", "fiscal_year")
            .agg(F.when(F.count(C.amount) == F.count(F.lit(1)), halved).alias("borrowed")))


def historical_annual_cash_flows(totals: DataFrame) -> DataFrame:
    """Annual total receipts and disbursements side by side, with the balance direction.

    ``totals`` is ``annual_general_fund_totals`` at the as-of vintage.
    """
    rows = totals.where(C.name.isin(*TOTAL_NAMES))
    revenue = F.max(F.when(C.name == TOTAL_RECEIPTS, C.total)).alias("revenue")
    expenditures = F.max(F.when(C.name == TOTAL_DISBURSEMENTS, C.total)).alias("expenditures")
    r, e = C.revenue, C.expenditures
    direction = (F.when(r > e, "increase").when(r < e, "decrease").when(r == e, "flat"))
    return (rows.groupBy("entity_id", "fiscal_year").agg(revenue, expenditures)
            .select("entity_id", "fiscal_year", "revenue", "expenditures",
                    (r - e).alias("net"), direction.alias("direction")))


def quarter_months(v: AsOf) -> Column:
    return C.fiscal_month.between(3 * v.quarter - 2, 3 * v.quarter)


def monthly_actuals_this_quarter(ledger: DataFrame, as_of) -> DataFrame:
    """Total receipts and disbursements in the as-of quarter's months, this year and last."""
    v = to_as_of(as_of)
    rows = ledger.where(C.name.isin(*TOTAL_NAMES) & C.kind.isin(*FLOW_KINDS) & quarter_months(v))
    return (V.compare_to_last_year(rows, v)
            .select("entity_id", "kind", "name", "fiscal_month",
                    month_name(C.fiscal_month).alias("month_name"),
                    "current_amount", "prior_amount"))


def quarter_totals_vs_last_year(monthly: DataFrame) -> DataFrame:
    """Quarter totals against the same quarter last year, with change and growth.

    ``monthly`` is ``monthly_actuals_this_quarter``.  Growth is NULL over a
    zero base; a zero change counts as 'more'.
    """
    current = F.coalesce(F.sum("current_amount"), F.lit(0.0))
    prior = F.coalesce(F.sum("prior_amount"), F.lit(0.0))
    change = C.current_total - C.prior_total
    return (monthly.groupBy("entity_id", "kind")
            .agg(current.alias("current_total"), prior.alias("prior_total"))
            .select("entity_id", "kind", "current_total", "prior_total",
                    change.alias("change"),
                    F.when(C.prior_total != 0,
                           change / C.prior_total * 100).alias("growth_pct"),
                    F.when(change >= 0, "more").otherwise("less").alias("direction")))


def projection_accuracy_of(changes: DataFrame, name: str, as_of,
                           excluded: DataFrame | None = None) -> DataFrame:
    """Projected against actual annual change of one line.

    ``changes`` is ``actual_vs_projected_changes``; ``excluded`` optionally lists
    vintages (entity_id, fiscal_year, quarter) whose projection is left out.
    """
    v = to_as_of(as_of)
    rows = changes.where(C.name == name)
    if excluded is not None:
        drop = (excluded.where(C.quarter == v.quarter)
                .select("entity_id", "fiscal_year").distinct())
        rows = rows.join(drop, ["entity_id", "fiscal_year"], "left_anti")
    return rows.select("entity_id", "fiscal_year", "projected_change", "actual_change")


def annual_changes(totals: DataFrame, kind: str, as_of) -> DataFrame:
    """Year-over-year change of every line of one kind, with lines ordered by this year's total.

    ``totals`` is ``annual_general_fund_totals``.  The change compares with
    exactly the previous fiscal year (a range frame of one year, so a gap is
    never bridged).  Years in which every line's change is missing are dropped.
    Windows run per entity over annual totals: at most one row per line and
    fiscal year.
    """
    v = to_as_of(as_of)
    rows = totals.where(C.kind == kind)
    by_line = Window.partitionBy("entity_id", "name")
    previous = by_line.orderBy("fiscal_year").rangeBetween(-1, -1)
    with_change = rows.select(
        "entity_id", "name", "fiscal_year",
        (C.total - F.max("total").over(previous)).alias("change"),
        F.max(F.when(C.fiscal_year == v.year, C.total)).over(by_line).alias("total_this_year"))
    kept = (with_change
            .withColumn("changes_in_year",
                        F.count("change").over(Window.partitionBy("entity_id", "fiscal_year")))
            .where(C.changes_in_year > 0))
    order = Window.partitionBy("entity_id").orderBy(
        C.total_this_year.asc_nulls_last(), C.name)
    return kept.select("entity_id", "name", "fiscal_year", "change",
                       F.dense_rank().over(order).alias("sort_order"))


def _month_pairs(is_current: Column) -> list[Column]:
    cols = []
    for m, suffix in enumerate(MONTH_SUFFIXES, start=1):
        month = C.fiscal_month == m
        cols.append(F.max(F.when(is_current & month, C.amount)).alias(f"cur_{suffix}"))
        cols.append(F.max(F.when(~is_current & month, C.amount)).alias(f"pri_{suffix}"))
    return cols


def _month_changes() -> list[Column]:
    return [(F.col(f"cur_{s}") - F.col(f"pri_{s}")).alias(f"change_{s}") for s in MONTH_SUFFIXES]


def changes_since_last_quarter(ledger: DataFrame, kind: str, as_of) -> DataFrame:
    """Line-by-month matrix of revisions since the preceding report, with an annual column.

    One conditional aggregation per (entity, line) over the two reports
    gives all twelve monthly changes; ``change_annual`` sums the non-NULL
    changes (0 when none), so a month missing on one side does not count.
    Lines are numbered by their current annual amount, then by name.
    """
    v = to_as_of(as_of)
    is_current = V.vintage_is(v)
    rows = ledger.where((C.kind == kind) & (is_current | V.vintage_is(v.prior)))
    matrix = (rows.groupBy("entity_id", "name")
              .agg(*_month_pairs(is_current),
                   V.sum_or_zero(F.when(is_current, C.amount)).alias("current_total"))
              .select("entity_id", "name", "current_total", *_month_changes()))
    annual = sum(F.coalesce(F.col(f"change_{s}"), F.lit(0.0)) for s in MONTH_SUFFIXES)
    order = Window.partitionBy("entity_id").orderBy("current_total", "name")
    return matrix.select("entity_id", "name", *[f"change_{s}" for s in MONTH_SUFFIXES],
                         annual.alias("change_annual"),
                         F.row_number().over(order).alias("sort_order"))


def revenue_changes_since_last_quarter(ledger: DataFrame, as_of) -> DataFrame:
    return changes_since_last_quarter(ledger, REVENUE, as_of)


def spending_changes_since_last_quarter(ledger: DataFrame, as_of) -> DataFrame:
    return changes_since_last_quarter(ledger, SPENDING, as_of)


def balance_changes_since_last_quarter(ledger: DataFrame, as_of) -> DataFrame:
    """Fund-by-month matrix of balance revisions, in a fixed fund order, no annual column.

    A fund whose current and prior amounts are NULL in every month is left out.
    """
    v = to_as_of(as_of)
    is_current = V.vintage_is(v)
    rows = ledger.where((C.kind == FUND_BALANCE) & C.name.isin(*REVISION_MATRIX_FUNDS)
                        & (is_current | V.vintage_is(v.prior)))
    order = F.array_position(F.array(*[F.lit(f) for f in REVISION_MATRIX_FUNDS]), C.name)
    return (rows.groupBy("entity_id", "name")
            .agg(*_month_pairs(is_current), F.count(C.amount).alias("values"))
            .where(C.values > 0)
            .select("entity_id", "name", *_month_changes(), order.cast("int").alias("sort_order")))
