"""Hand-worked checks across lines and reports, and the rules of a safe ledger."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledger_rows import catalog, filings, ledger, statement
from vintage_ledger import jobs
from vintage_ledger.model import LEDGER_COLUMNS, STATEMENT_LINES, STATEMENT_TABLES
from vintage_ledger.plans import checks as K
from vintage_ledger.sources import upsert as U
from vintage_ledger.sources.ledger import StoredLedgerSource, build_ledger
from vintage_ledger.sources.quarantine import filing_quarantine
from vintage_ledger.sources.store import shared_dir, write_ledger
from vintage_ledger.sources.tables import CashTables

FUND, REV, SPD, BS = "Fund Balance", "Revenue", "Spending", "Balance Sheet"


def _funds(month, total, general, capital, grants=None, other=None):
    values = {"Consolidated Cash": total, "General Fund": general, "Total Capital Funds": capital,
              "Grants Fund": grants, "Other Funds": other}
    return [(1, 2020, 1, FUND, name, month, amount) for name, amount in values.items()]


def test_fund_identity(spark):
    rows = (_funds(1, 10.0, 6.0, 4.0) + _funds(2, 10.003, 6.0, 4.0) + _funds(3, 9.0, 6.0, 4.0)
            + _funds(4, 10.0, None, 4.0) + _funds(5, 11.0, 6.0, 4.0) + _funds(6, 10.0025, 6.0, 4.0))
    (got,) = K.fund_identity_check(ledger(spark, rows)).collect()
    assert (got.checked_months, got.off_months) == (5, [2, 3, 5])
    assert got.largest_difference == -1.0  # the earlier of two equal ones


def test_rollforward_reports_only_checkable_months_that_do_not_add_up(spark):
    rows = []
    for month, balance, receipts, spent, borrowed in (
            (1, 5.0, 9.0, 1.0, 0.0), (2, 7.0, 3.0, 1.0, 0.0), (3, 8.0, 3.0, 1.0, 1.0),
            (4, None, 1.0, 1.0, 0.0), (5, 20.0, 1.0, 1.0, 0.0)):
        rows += [(1, 2020, 2, FUND, "General Fund", month, balance),
                 (1, 2020, 2, REV, "Total Cash Receipts", month, receipts),
                 (1, 2020, 2, SPD, "Total Disbursements", month, spent), (1, 2020, 2, BS, "TRAN", month, borrowed)]
    (got,) = K.general_fund_rollforward(ledger(spark, rows)).collect()
    assert (got.fiscal_month, got.balance_change, got.net_flow, got.difference) == (3, 1.0, 3.0, -2.0)


def test_revision_bias(spark):
    rows = []
    for year, revision in ((2018, 2.0), (2019, 4.0), (2020, 9.0)):
        rows += [(1, year, 1, REV, "Sales Tax", 1, 10.0), (1, year, 4, REV, "Sales Tax", 1, 10.0 + revision),
                 (1, year, 1, REV, "Sales Tax", 2, None), (1, year, 4, REV, "Sales Tax", 2, 5.0)]
    rows += [(2, 2020, 1, SPD, "Debt Service", 1, 1.0), (2, 2020, 4, SPD, "Debt Service", 1, 0.0),
             (3, 2020, 4, SPD, "Debt Service", 1, 0.0)]
    got = {r.entity_id: r for r in K.revision_bias_by_line(ledger(spark, rows)).collect()}
    assert set(got) == {1, 2}
    assert (got[1].years, got[1].mean_revision, round(got[1].revision_spread, 4)) == (3, 5.0, 3.6056)
    assert (got[2].years, got[2].mean_revision, got[2].revision_spread) == (1, -1.0, None)


def _tables(spark, receipts=((1, 1, 10.0),), filed=((1, 1, 2020, 4, 1),)):
    """Filings (id, entity, year, quarter, day) and receipts (filing, month, total), others empty."""
    entity = {f[0]: f[1:4] for f in filed}
    lines = STATEMENT_LINES["receipts"]
    rows = [(f, *entity[f], month, *[total if c.startswith("total") else 1.0 for c in lines])
            for f, month, total in receipts]
    statements = {t: statement(spark, t, rows if t == "receipts" else []) for t in STATEMENT_TABLES}
    return filings(spark, [(*f[:4], dt.datetime(2020, 1, f[4])) for f in filed]), statements


def test_quarantine_names_every_reason(spark):
    """Deliberately damaged deliveries, made up for the test."""
    filed, statements = _tables(spark, [(1, 1, 10.0), (1, 1, 10.0), (1, 1, 11.0), (1, 13, 5.0), (2, 2, 5.0)],
                                [(1, 1, 2020, 4, 1), (2, 2, 2020, 4, 1)])
    moved = filed.where("filing_id = 1").withColumn("entity_id", F.lit(7).cast("long"))
    conflicting = filed.where("filing_id = 1").union(moved)
    known = {(r.table_name, r.filing_id, r.month, r.reason, r.copies)
             for r in filing_quarantine(conflicting, statements).collect()}
    assert known == {("filings", 1, None, "conflict", 2), ("receipts", 1, 1, "duplicate", 2),
                     ("receipts", 1, 1, "conflict", 2), ("receipts", 1, 13, "bad_month", 1),
                     ("receipts", 2, 2, "orphan", 1)}
    elsewhere = {(r.table_name, r.filing_id, r.month, r.reason, r.copies)
                 for r in filing_quarantine(moved.union(moved), statements).where("filing_id = 1").collect()}
    assert elsewhere >= {("filings", 1, None, "duplicate", 2), ("receipts", 1, 1, "mismatch", 3)}


CHECKED_BY = ("annual_general_fund_totals", "actual_vs_projected_changes", "historical_annual_cash_flows",
              "historical_accuracy_of_revenue_projection", "annual_changes_in_revenue", "revision_size_quantiles",
              "revision_telescoping", "revision_bias_by_line")


def test_conflicting_rows_fail_every_job(spark):
    """Two different rows for one filing and month fail a query even if it never uses the month."""
    filed, statements = _tables(spark, [(1, 1, 10.0), (1, 1, 11.0)])
    built = build_ledger(filed, statements, catalog(spark))
    with pytest.raises(PySparkException):
        built.count()

    class Conflicting:
        def __init__(self):
            self.spark = spark

        def ledger(self, kinds=None, lines=None, **_):
            return build_ledger(filed, statements, catalog(spark), kinds, lines)

    for name in CHECKED_BY:
        with pytest.raises(PySparkException, match="two different receipts rows"):
            getattr(jobs, name)(spark, Conflicting()).collect()


def test_stored_ledger_shows_what_was_added_and_replaced(spark):
    path = os.path.join(shared_dir(spark), "stored", uuid.uuid4().hex)

    def stored():
        source = StoredLedgerSource(CashTables(spark, "unused"), path)
        return sorted((r.fiscal_year, r.amount) for r in source.ledger().collect())

    row = (1, 2020, 1, REV, "Sales Tax", 1, 1.0)
    write_ledger(ledger(spark, [row]), path)
    assert stored() == [(2020, 1.0)]
    write_ledger(ledger(spark, [(1, 2021, 1, REV, "Sales Tax", 1, 2.0)]), path)
    write_ledger(ledger(spark, [(*row[:6], 3.0)]), path)
    assert stored() == [(2020, 3.0), (2021, 2.0)]
    write_ledger(ledger(spark, [row]), path, whole=True)
    assert stored() == [(2020, 1.0)]


def test_year_end_jobs_reject_other_quarters(spark):
    for job in (jobs.cash_to_accrual_band, jobs.fund_balance_revisions):
        with pytest.raises(ValueError, match="quarter 4"):
            job(spark, "unused", (2026, 2))


def test_stopped_upsert_is_finished_by_the_next(spark, monkeypatch):
    path = os.path.join(shared_dir(spark), "upsert", uuid.uuid4().hex)
    U.store_ledger(*_tables(spark, [(1, 1, 10.0), (2, 1, 20.0)], [(1, 1, 2020, 4, 1), (2, 2, 2020, 4, 1)]),
                   catalog(spark), path)
    batch = _tables(spark, [(3, 1, 30.0)], [(3, 1, 2020, 4, 2)])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(U, "put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            U.upsert_ledger(spark, path, *batch, catalog(spark))
    assert U.finish_stopped_merges(spark, path) == 1 and U.finish_stopped_merges(spark, path) == 0
    assert U.upsert_ledger(spark, path, *batch, catalog(spark)) == 0
    totals = U.read_stored_ledger(spark, path).where("name = 'Total Cash Receipts'").select(*LEDGER_COLUMNS)
    assert sorted((r.entity_id, r.amount) for r in totals.collect()) == [(1, 30.0), (2, 20.0)]
