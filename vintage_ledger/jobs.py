"""Runnable jobs: each reads a data folder and returns one analysis as a DataFrame.

Every job takes the Spark session and the folder holding the source tables
(``filings.parquet``, ``receipts.parquet``, ...), plus its own parameters with
defaults.  A job builds only the part of the ledger it needs: the statement
tables of the kinds it reads and, where it singles out lines, only those
columns, so Parquet scans read no more than the analysis uses.  Vintage
filters are pushed by Catalyst into the filings scan.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from .model import (BALANCE_SHEET, CONSOLIDATED_CASH, DEFAULT_AS_OF, DEFAULT_YEAR_END_AS_OF,
                    FLOW_KINDS, FUND_BALANCE, GENERAL_FUND, LINE_CODE, MAIN_FUNDS, REVENUE,
                    SPENDING, STATEMENT_LINES, TABLE_OF_KIND,
                    TOTAL_DISBURSEMENTS, TOTAL_RECEIPTS, TRAN, as_of as to_as_of)
from .functions.calendar import with_actual_flags, with_fiscal_calendar, with_month_end
from .functions.labels import vintage_labels as _vintage_labels, with_currency_labels
from .operators import estimation as E
from .operators import vintages as V
from .plans import analytics as A
from .plans.audits import cash_known_at_audit as _cash_known_at_audit
from .plans.amendments import amendment_deltas as _amendment_deltas
from .plans.bundle import report_bundle as _report_bundle
from .plans.bundle import report_bundle_backfill as _report_bundle_backfill
from .plans import checks as K
from .plans import fund_balances as FB
from .plans import general_fund as GF
from .plans import outlook as O
from .plans.scorecard import scorecard
from .sources.documents import source_report_parsing as _source_report_parsing
from .sources.entities import entity_directory_clean as _entity_directory_clean, entity_types
from .sources.filings import (chosen_filings, submitted_by,
                              vintage_filing_choice as _vintage_filing_choice)
from .sources.history import DEFAULT_KNOWN_AT, ledger_changes as _ledger_changes
from .sources.ledger import AsOfYearsSource, LedgerSource, StoredLedgerSource
from .sources.repair import missing_cell_repair as _missing_cell_repair
from .sources.quarantine import filing_quarantine as _filing_quarantine
from .sources.store import read_ledger, remove_own_folder, work_dir, write_ledger
from .sources.tables import CashTables, table_path
from .streaming.alerts import GRACE_DAYS, watch_reports

TOTAL_LINES = (LINE_CODE[TOTAL_RECEIPTS], LINE_CODE[TOTAL_DISBURSEMENTS])
CATEGORY_LINES = tuple(c for kind in FLOW_KINDS for c in STATEMENT_LINES[TABLE_OF_KIND[kind]] if c not in TOTAL_LINES)
# Every statement row gives one ledger row per column, so reading only the
# main fund columns keeps the set of (vintage, month) rows unchanged.
MAIN_FUND_LINES = tuple(LINE_CODE[n] for n in MAIN_FUNDS)


def source(spark: SparkSession, data_dir):
    """The ledger to read: built from the statements of a folder, or ``data_dir`` if it is a source.

    Every job that reads the ledger takes such a source in place of the folder, for
    instance ``StoredLedgerSource(CashTables(spark, folder), ledger_path)``.
    """
    return LedgerSource(CashTables(spark, data_dir)) if isinstance(data_dir, str) else data_dir


@contextmanager
def stored_once(spark: SparkSession, data_dir: str):
    """The ledger of ``data_dir``, stored for the length of the block and then removed."""
    path = work_dir(spark, data_dir, "ledger_for_reports", uuid.uuid4().hex)
    tables = CashTables(spark, data_dir)
    try:
        write_ledger(LedgerSource(tables).to_store(), path, gathered=True)
        yield StoredLedgerSource(tables, path)
    finally:
        remove_own_folder(spark, path)


def _year_end(as_of) -> int:
    v = to_as_of(as_of)
    if v.quarter != 4:
        raise ValueError(f"this needs a final report, of quarter 4, not {v.quarter}")
    return v.year


def _ledger(spark, data_dir, kinds=None, lines=None) -> DataFrame:
    return source(spark, data_dir).ledger(kinds=kinds, lines=lines)


def _accruals(spark, data_dir) -> DataFrame:
    return source(spark, data_dir).accruals()


# Vintage operators ----------------------------------------------------------

def compare_to_last_quarter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each ledger value of the as-of report beside the preceding report's."""
    return V.compare_to_last_quarter(_ledger(spark, data_dir), as_of)


def compare_to_last_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each ledger value of the as-of report beside last year's final report's."""
    return V.compare_to_last_year(_ledger(spark, data_dir), as_of)


def annual_general_fund_totals(spark: SparkSession, data_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Annual totals of every revenue and spending line per entity and year."""
    return V.annual_general_fund_totals(_ledger(spark, data_dir, FLOW_KINDS), as_of)


def historical_balance_by_quarter(spark: SparkSession, data_dir: str,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Main fund balances at the end of the as-of quarter in every year."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE], MAIN_FUND_LINES)
    return V.historical_balance_by_quarter(ledger, as_of)


def balances_excluding_tran(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """End-of-quarter balances with and without the short-term borrowing still held."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE, BALANCE_SHEET],
                     MAIN_FUND_LINES + (LINE_CODE[TRAN],))
    return V.balances_excluding_tran(ledger, as_of)


def annual_projection_accuracy(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               kind: str = FUND_BALANCE) -> DataFrame:
    """Year-end actual minus the quarter-Q projection, per line of one kind."""
    return V.annual_projection_accuracy(_ledger(spark, data_dir, [kind]), as_of, kind)


def actual_vs_projected_changes(spark: SparkSession, data_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Projected and actual year-over-year change of every revenue and spending line."""
    return V.actual_vs_projected_changes(_ledger(spark, data_dir, FLOW_KINDS), as_of)


def cash_to_accrual_band(spark: SparkSession, data_dir: str, as_of=DEFAULT_YEAR_END_AS_OF,
                         k: float = 2.0) -> DataFrame:
    """Accrual balance estimated from year-end cash, with a prediction band."""
    year = _year_end(as_of)
    ledger = _ledger(spark, data_dir, [FUND_BALANCE], [LINE_CODE[GENERAL_FUND]])
    return E.cash_to_accrual_band(ledger, _accruals(spark, data_dir), year, k)


def cash_to_accrual_band_all_years(spark: SparkSession, data_dir: str,
                                   k: float = 2.0) -> DataFrame:
    """Backtest of the band: each year fitted on earlier years only, against the audit."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE], [LINE_CODE[GENERAL_FUND]])
    return E.cash_to_accrual_band_all_years(ledger, _accruals(spark, data_dir), k)


def accrual_balance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audited accrual balance per entity and year, the latest restatement winning."""
    return _accruals(spark, data_dir)


# General Fund reports -------------------------------------------------------

def historical_monthly_cash_flows(spark: SparkSession, data_dir: str, last_year: int | None = None) -> DataFrame:
    """Monthly final total receipts beside total disbursements over the whole history."""
    return GF.historical_monthly_cash_flows(_ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES), last_year)


def annual_tran(spark: SparkSession, data_dir: str, last_year: int | None = None) -> DataFrame:
    """Short-term borrowing per entity and year from final reports."""
    return GF.annual_tran(_ledger(spark, data_dir, [BALANCE_SHEET], [LINE_CODE[TRAN]]), last_year)


def fund_balance_revisions(spark: SparkSession, data_dir: str,
                           as_of=DEFAULT_YEAR_END_AS_OF) -> DataFrame:
    """This year's cash balance and accrual band beside last year's pair, per entity."""
    return E.fund_balance_revisions(cash_to_accrual_band(spark, data_dir, as_of), _year_end(as_of))


def historical_annual_cash_flows(spark: SparkSession, data_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Annual total receipts and disbursements with the balance direction."""
    ledger = _ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES)
    return GF.historical_annual_cash_flows(V.annual_general_fund_totals(ledger, as_of))


def monthly_actuals_this_quarter(spark: SparkSession, data_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total receipts and disbursements in the as-of quarter's months, this year and last."""
    ledger = _ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES)
    return GF.monthly_actuals_this_quarter(ledger, as_of)


def quarter_totals_vs_last_year(spark: SparkSession, data_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarter totals against the same quarter last year, with change and growth."""
    return GF.quarter_totals_vs_last_year(monthly_actuals_this_quarter(spark, data_dir, as_of))


def historical_accuracy_of_revenue_projection(spark: SparkSession, data_dir: str,
                                              as_of=DEFAULT_AS_OF,
                                              excluded: DataFrame | None = None) -> DataFrame:
    """Projected against actual annual change of total receipts."""
    ledger = _ledger(spark, data_dir, [REVENUE], [LINE_CODE[TOTAL_RECEIPTS]])
    changes = V.actual_vs_projected_changes(ledger, as_of)
    return GF.projection_accuracy_of(changes, TOTAL_RECEIPTS, as_of, excluded)


def historical_accuracy_of_spending_projection(spark: SparkSession, data_dir: str,
                                               as_of=DEFAULT_AS_OF,
                                               excluded: DataFrame | None = None) -> DataFrame:
    """Projected against actual annual change of total disbursements."""
    ledger = _ledger(spark, data_dir, [SPENDING], [LINE_CODE[TOTAL_DISBURSEMENTS]])
    changes = V.actual_vs_projected_changes(ledger, as_of)
    return GF.projection_accuracy_of(changes, TOTAL_DISBURSEMENTS, as_of, excluded)


def annual_changes_in_revenue(spark: SparkSession, data_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-over-year change of every revenue line, lines ordered by this year's total."""
    totals = V.annual_general_fund_totals(_ledger(spark, data_dir, [REVENUE]), as_of)
    return GF.annual_changes(totals, REVENUE, as_of)


def annual_changes_in_spending(spark: SparkSession, data_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-over-year change of every spending line, lines ordered by this year's total."""
    totals = V.annual_general_fund_totals(_ledger(spark, data_dir, [SPENDING]), as_of)
    return GF.annual_changes(totals, SPENDING, as_of)


def revenue_changes_since_last_quarter(spark: SparkSession, data_dir: str,
                                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Line-by-month matrix of revenue revisions since the preceding report."""
    return GF.revenue_changes_since_last_quarter(_ledger(spark, data_dir, [REVENUE]), as_of)


def spending_changes_since_last_quarter(spark: SparkSession, data_dir: str,
                                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Line-by-month matrix of spending revisions since the preceding report."""
    return GF.spending_changes_since_last_quarter(_ledger(spark, data_dir, [SPENDING]), as_of)


def balance_changes_since_last_quarter(spark: SparkSession, data_dir: str,
                                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fund-by-month matrix of balance revisions since the preceding report."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE], MAIN_FUND_LINES)
    return GF.balance_changes_since_last_quarter(ledger, as_of)


# Fund balance reports -------------------------------------------------------

def historical_annual_balance_changes(spark: SparkSession, data_dir: str,
                                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-over-year change of each main fund's end-of-quarter balance."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE], MAIN_FUND_LINES)
    return FB.historical_annual_balance_changes(V.historical_balance_by_quarter(ledger, as_of))


def actual_balance_vs_last_quarters_projection(spark: SparkSession, data_dir: str,
                                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual end-of-quarter fund balances against last quarter's projection."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE], MAIN_FUND_LINES)
    return FB.actual_balance_vs_last_quarters_projection(ledger, as_of)


def change_in_eoy_balance_projection(spark: SparkSession, data_dir: str,
                                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revision of each main fund's projected June balance since the preceding report."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE], MAIN_FUND_LINES)
    return FB.change_in_eoy_balance_projection(ledger, as_of)


def historical_eoq_balances(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """End-of-quarter balances of the four main funds in long form."""
    return FB.historical_eoq_balances(historical_balance_by_quarter(spark, data_dir, as_of))


def historical_eoq_balances_without_tran(spark: SparkSession, data_dir: str,
                                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """End-of-quarter balances in long form with two borrowing-free series."""
    return FB.historical_eoq_balances_without_tran(balances_excluding_tran(spark, data_dir, as_of))


def this_year_vs_last_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly General Fund and Consolidated Cash balances against last year's."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE],
                     [LINE_CODE[GENERAL_FUND], LINE_CODE[CONSOLIDATED_CASH]])
    return FB.this_year_vs_last_year(ledger, as_of)


def historical_accuracy_of_eoy_projection(spark: SparkSession, data_dir: str,
                                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-end balance error of the quarter-Q projection, split into higher and lower parts."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE],
                     [LINE_CODE[GENERAL_FUND], LINE_CODE[CONSOLIDATED_CASH]])
    accuracy = V.annual_projection_accuracy(ledger, as_of, FUND_BALANCE)
    return FB.historical_accuracy_of_eoy_projection(accuracy)


# Loading, scans and history ---------------------------------------------------

def statement_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the whole ledger, store it partitioned by vintage and return the stored table.

    ``out`` defaults to a folder under the session's shared checkpoint folder.
    """
    path = out or work_dir(spark, data_dir, "ledger")
    write_ledger(LedgerSource(CashTables(spark, data_dir)).to_store(), path, whole=True, gathered=True)
    return read_ledger(spark, path)


def vintage_filing_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage: the filing the ledger uses, the number of filings and arrival times."""
    return _vintage_filing_choice(CashTables(spark, data_dir).filings)


def filing_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Statement and filing rows that cannot enter the ledger as delivered, with the reason.

    The result is also written beside the stored ledger (``out`` or the
    shared work folder) and returned as read back.
    """
    tables = CashTables(spark, data_dir)
    path = out or work_dir(spark, data_dir, "quarantine")
    _filing_quarantine(tables.filings, tables.statements()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def entity_directory_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities with tidy names and types and their filing span."""
    tables = CashTables(spark, data_dir)
    return _entity_directory_clean(tables.entities, tables.filings)


def report_vintage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The as-of report's ledger rows for every entity, flagged actual or projected."""
    v = to_as_of(as_of)
    rows = _ledger(spark, data_dir).where(V.vintage_is(v))
    return rows.withColumn("is_actual", F.col("fiscal_month") <= v.last_actual_month)


def revenue_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of kind Revenue, from the receipts statements only."""
    return _ledger(spark, data_dir, [REVENUE])


def spending_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of kind Spending, from the disbursements statements only."""
    return _ledger(spark, data_dir, [SPENDING])


def balance_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of kind Balance Sheet, including the signed TRAN flows."""
    return _ledger(spark, data_dir, [BALANCE_SHEET])


def fund_balance_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of kind Fund Balance: month-end balances, never summed."""
    return _ledger(spark, data_dir, [FUND_BALANCE])


def ledger_as_known_at(spark: SparkSession, data_dir: str,
                       known_at: str = DEFAULT_KNOWN_AT) -> DataFrame:
    """The ledger as it stood at ``known_at``, from the filings submitted by then."""
    src = source(spark, data_dir)
    return src.ledger(filings=src.tables.filings.where(submitted_by(known_at)))


def ledger_changes_since(spark: SparkSession, data_dir: str,
                         known_at: str = DEFAULT_KNOWN_AT) -> DataFrame:
    """Ledger rows added, removed or changed since ``known_at``."""
    src = source(spark, data_dir)
    return _ledger_changes(src.tables.filings, src.tables.statements(), src.tables.line_catalog,
                           known_at)


# Calendar and label columns ---------------------------------------------------

def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal-calendar attributes of every ledger row."""
    return with_fiscal_calendar(_ledger(spark, data_dir))


def month_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end date and short label of every ledger row."""
    return with_month_end(_ledger(spark, data_dir))


def actual_projected_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row flagged actual or projected, with the drawing segment."""
    return with_actual_flags(_ledger(spark, data_dir))


def vintage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short tags of every filed report vintage and of its preceding vintage."""
    return _vintage_labels(CashTables(spark, data_dir).filings)


def currency_labels(spark: SparkSession, data_dir: str, decimals: int = 0,
                    plus_sign: bool = False, suffix: str = "M") -> DataFrame:
    """Money labels of every ledger amount, in millions and in billions from 1000 up."""
    return with_currency_labels(_ledger(spark, data_dir), decimals, plus_sign, suffix)


# Analyses ---------------------------------------------------------------------

def total_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where a total line disagrees with the sum of its category lines."""
    return A.total_line_reconciliation(_ledger(spark, data_dir, FLOW_KINDS))


def year_to_date_cash(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-to-date total receipts and disbursements against last year's final figures."""
    return A.year_to_date_cash(_ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES), as_of)


def monthly_seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly share of the year's receipts and disbursements, from final reports."""
    return A.monthly_seasonality_profile(_ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES))


def revision_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of relative quarter-to-quarter revisions of annual totals."""
    return A.revision_size_quantiles(_ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES))


def revision_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's value of every line through its fiscal year's four reports."""
    return A.revision_path(_ledger(spark, data_dir))


def revision_telescoping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual line totals in a year's four reports and the revision from first to final."""
    return A.revision_telescoping(_ledger(spark, data_dir, FLOW_KINDS))


def quarter_revisions_all_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions since the preceding report, for every filed vintage at once."""
    src = source(spark, data_dir)
    return A.quarter_revisions_all_vintages(src.ledger(), src.tables.filings)


def projection_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of Q1-Q3 projections of year-end receipts, disbursements and General Fund."""
    ledger = _ledger(spark, data_dir, [REVENUE, SPENDING, FUND_BALANCE],
                     TOTAL_LINES + (LINE_CODE[GENERAL_FUND],))
    return A.projection_error_by_horizon(ledger)


def largest_revisions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      top: int = 100) -> DataFrame:
    """The largest annual revisions of total receipts or disbursements since the last report."""
    ledger = _ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES)
    return A.largest_revisions(GF.revenue_changes_since_last_quarter(ledger, as_of),
                               GF.spending_changes_since_last_quarter(ledger, as_of), top)


def peer_growth_rank(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Projected receipts growth ranked among entities of the same type."""
    tables = CashTables(spark, data_dir)
    ledger = _ledger(spark, data_dir, [REVENUE], [LINE_CODE[TOTAL_RECEIPTS]])
    totals = V.annual_general_fund_totals(ledger, as_of)
    return A.peer_growth_rank(totals, entity_types(tables.entities), as_of)


def group_cash_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """This year's receipts, disbursements and General Fund by type and region, with totals."""
    v = to_as_of(as_of)
    tables = CashTables(spark, data_dir)
    flows = _ledger(spark, data_dir, FLOW_KINDS, TOTAL_LINES)
    funds = _ledger(spark, data_dir, [FUND_BALANCE], MAIN_FUND_LINES)
    present = chosen_filings(tables.filings).where(V.vintage_is(v))
    return A.group_cash_rollup(present, V.annual_general_fund_totals(flows, v),
                               V.historical_balance_by_quarter(funds, v),
                               entity_types(tables.entities), v)


def tran_unrepaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity years whose short-term borrowing was not fully repaid within the year."""
    return A.tran_unrepaid(_ledger(spark, data_dir, [BALANCE_SHEET], [LINE_CODE[TRAN]]))


def cash_low_point(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lowest monthly General Fund balance of the report, with and without borrowing held."""
    ledger = _ledger(spark, data_dir, [FUND_BALANCE, BALANCE_SHEET],
                     [LINE_CODE[GENERAL_FUND], LINE_CODE[TRAN]])
    return A.cash_low_point(ledger, as_of)


def filing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from quarter end to arrival for every filing, and whether the ledger uses it."""
    return A.filing_timeliness(CashTables(spark, data_dir).filings)


def vintage_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing quarterly reports and statement months per entity and fiscal year."""
    tables = CashTables(spark, data_dir)
    return A.vintage_completeness(tables.filings, chosen_filings(tables.filings),
                                  tables.statements())


def entity_quarter_scorecard(spark: SparkSession, data_dir: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per entity summarising the quarter."""
    v = to_as_of(as_of)
    tables = CashTables(spark, data_dir)
    present = chosen_filings(tables.filings).where(V.vintage_is(v)).select("entity_id")
    growth = quarter_totals_vs_last_year(spark, data_dir, v)
    balances = historical_balance_by_quarter(spark, data_dir, v)
    revisions = None
    if v.quarter != 1:
        revisions = (actual_balance_vs_last_quarters_projection(spark, data_dir, v),
                     change_in_eoy_balance_projection(spark, data_dir, v))
    return scorecard(present, growth, balances, revisions, annual_tran(spark, data_dir), v)


def amendment_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each amended or resubmitted filing changed against the previous filing."""
    tables = CashTables(spark, data_dir)
    return _amendment_deltas(tables.filings, tables.statements())


def fund_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with the months whose Consolidated Cash is not the sum of the funds it holds."""
    return K.fund_identity_check(_ledger(spark, data_dir, [FUND_BALANCE]))


def general_fund_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where the General Fund moved by something other than the month's flows."""
    return K.general_fund_rollforward(_ledger(
        spark, data_dir, None, (*TOTAL_LINES, LINE_CODE[TRAN], LINE_CODE[GENERAL_FUND])))


def revision_bias_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each line's revision from a year's first to its final report."""
    return K.revision_bias_by_line(_ledger(spark, data_dir, FLOW_KINDS))


def year_end_outlook(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Likely year-end receipts, disbursements and General Fund, from past projections' errors."""
    return O.year_end_outlook(_ledger(spark, data_dir, [REVENUE, SPENDING, FUND_BALANCE],
                                      (*TOTAL_LINES, LINE_CODE[GENERAL_FUND])), as_of)


def reconciled_outlook(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Likely year-end value of every line, both totals and the General Fund, so that they add up."""
    return O.reconciled_outlook(_ledger(
        spark, data_dir, [REVENUE, SPENDING, FUND_BALANCE],
        (*TOTAL_LINES, *CATEGORY_LINES, LINE_CODE[GENERAL_FUND])), as_of)


def cash_shortfall_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely each General Fund falls below zero before year end, judged by past projections."""
    return O.cash_shortfall_risk(_ledger(spark, data_dir, [FUND_BALANCE], [LINE_CODE[GENERAL_FUND]]), as_of)


def next_year_borrowing_need(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             receipts_growth: float = 0.0, disbursements_growth: float = 0.0) -> DataFrame:
    """Short-term borrowing each entity needs next year, and the month when cash is lowest."""
    ledger = _ledger(spark, data_dir, None, (*TOTAL_LINES, LINE_CODE[TRAN], LINE_CODE[GENERAL_FUND]))
    return O.next_year_borrowing_need(ledger, as_of, receipts_growth, disbursements_growth)


def year_end_revision_bridge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which lines moved each entity's projected June General Fund balance since the last report."""
    return O.year_end_revision_bridge(_ledger(
        spark, data_dir, None, (*CATEGORY_LINES, LINE_CODE[TRAN], LINE_CODE[GENERAL_FUND])), as_of)


def source_report_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement lines of the reports that were only published as text documents."""
    tables = CashTables(spark, data_dir)
    return _source_report_parsing(tables.table("report_documents"), tables.line_catalog)


def missing_cell_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month cells that published reports print as n/a, recovered from the sums around them."""
    tables = CashTables(spark, data_dir)
    return _missing_cell_repair(tables.table("report_documents"), tables.line_catalog)


def overdue_report_alerts(spark: SparkSession, data_dir: str, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Quarterly reports that were not filed in time, from the folder's filings read as a stream from the start."""
    # A stream's source is a folder or, as here for a table in a single file, a pattern.
    return watch_reports(spark, table_path(data_dir, "filings") + "*",
                         work_dir(spark, data_dir, "alerts", uuid.uuid4().hex), grace_days)


def cash_known_at_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-end cash balance that was current at each audit, beside today's."""
    tables = CashTables(spark, data_dir)
    return _cash_known_at_audit(tables.accrual_balances, tables.filings, tables.statement("fund_balances"),
                                _ledger(spark, data_dir, [FUND_BALANCE], [LINE_CODE[GENERAL_FUND]]))


# Report bundles -----------------------------------------------------------------

_WITHOUT_AS_OF = frozenset({"historical_monthly_cash_flows", "annual_tran"})


def report_frame(spark: SparkSession, data_dir: str, report: str, as_of) -> DataFrame:
    """The DataFrame of one bundle report at ``as_of``."""
    job = globals()[report]
    return job(spark, data_dir) if report in _WITHOUT_AS_OF else job(spark, data_dir, as_of)


def report_bundle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  out: str | None = None, ledger: str | None = None) -> DataFrame:
    """Write every report valid at ``as_of`` as a table and return the manifest.

    The reports read the ledger stored at the path ``ledger``, or else one that is
    built from the statements once, for all of them, and removed afterwards.
    """
    root = out or work_dir(spark, data_dir, "reports")

    def run(reads) -> DataFrame:
        return _report_bundle(spark, lambda report, v: report_frame(spark, reads, report, v), as_of, root)

    if ledger is not None:
        return run(StoredLedgerSource(CashTables(spark, data_dir), ledger))
    with stored_once(spark, data_dir) as reads:
        return run(reads)


# A far-future year at which the backfill runs each report once for all
# as-of years of a quarter (see AsOfYearsSource).
CANONICAL_YEAR = 2400
_YEAR_COLUMNS = frozenset({"fiscal_year", "first_year", "last_year"})


def _as_of_years_frame(frame: DataFrame, quarter: int) -> DataFrame:
    """A report computed at (CANONICAL_YEAR, quarter) back in real years, tagged by as-of."""
    as_of_year = F.col("entity_id.as_of_year")
    shift = F.lit(CANONICAL_YEAR) - as_of_year
    cols = [as_of_year.alias("as_of_year"), F.lit(quarter).alias("as_of_quarter")]
    for c in frame.columns:
        if c == "entity_id":
            cols.append(F.col("entity_id.id").alias("entity_id"))
        elif c in _YEAR_COLUMNS:
            cols.append((F.col(c) - shift).cast("int").alias(c))
        else:
            cols.append(c)
    return frame.select(*cols)


def report_for_as_of_years(spark: SparkSession, data_dir: str, report: str, quarter: int,
                           years) -> DataFrame:
    """One report for every as-of (year, quarter) in ``years`` x {quarter}, in one plan."""
    years = sorted(set(years))
    if report in _WITHOUT_AS_OF:
        tags = F.explode(F.array(*[F.lit(y) for y in years])).alias("as_of_year")
        return report_frame(spark, data_dir, report, None).select(
            tags, F.lit(quarter).alias("as_of_quarter"), "*")
    reads = AsOfYearsSource(source(spark, data_dir), years, CANONICAL_YEAR)
    return _as_of_years_frame(report_frame(spark, reads, report, (CANONICAL_YEAR, quarter)), quarter)


def report_bundle_backfill(spark: SparkSession, data_dir: str,
                           out: str | None = None) -> DataFrame:
    """Rebuild the report bundle of every filed vintage at once and return all manifests.

    The whole ledger is built and stored once.  Each report then runs as one
    plan per quarter covering all as-of years of that quarter, and is written
    once, partitioned by as-of vintage, into the folders a per-vintage bundle
    writes.
    """
    root = out or work_dir(spark, data_dir, "reports")
    filed = CashTables(spark, data_dir).filings.select("fiscal_year", "quarter").distinct()
    as_ofs = [(r.fiscal_year, r.quarter) for r in filed.collect()]
    with stored_once(spark, data_dir) as reads:
        return _report_bundle_backfill(
            spark, lambda report, quarter, years: report_for_as_of_years(
                spark, reads, report, quarter, years), as_ofs, root)
