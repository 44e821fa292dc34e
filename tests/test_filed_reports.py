"""Repaired report documents, overdue reports, cash known at audits and amendments, worked by hand."""

import datetime as dt
import random

import pyarrow as pa
from ledger_rows import catalog, filings, ledger, statement
from vintage_ledger.model import ACCRUAL_SCHEMA, REPORT_DOCUMENTS_SCHEMA, STATEMENT_LINES
from vintage_ledger.plans.amendments import amendment_deltas
from vintage_ledger.plans.audits import cash_known_at_audit
from vintage_ledger.sources.repair import _repair, missing_cell_repair
from vintage_ledger.streaming.alerts import overdue_reports, reports, watch_reports
from vintage_ledger.streaming.ingest import filing_stream_amendments

MONTHS = "Jul Aug Sep Oct Nov Dec".split(), "Jan Feb Mar Apr May Jun".split()


def page(title, lines, total=True):
    """A made-up statement page; ``lines`` are (name, twelve cells and the total)."""
    halves = []
    for k, months in enumerate(MONTHS):
        heading = [*months, *(["Total"] if total and k else [])]
        halves.append("\n".join(["   " + " ".join(heading), *[
            f"{name} .... " + " ".join(str(c) for c in cells[6 * k:6 * k + len(heading)]) for name, cells in lines]]))
    return f"{title}\n" + "\n\n".join(halves)


def year(*first, rest=0, total=None):
    return [*first, *[rest] * (12 - len(first)), total]


def test_missing_cells_follow_from_the_sums_around_them(spark):
    receipts = page("CASH RECEIPTS (in thousands)", [
        ("PROPERTY TAX", year("n/a", 20, "n/a", total=33)),  # the months follow from their columns only
        ("Wage Tax*", year("n/a", 5, 7, total=16)),  # July: 16 - 12 = 4, then Property Tax 10 - 4 - 1
        ("Sales Tax", year(1, "n/a", "n/a", total="n/a")),
        ("Business Tax", year(*["n/a"] * 12, total="n/a")),  # the entity has no such line
        ("Total Cash Receipts", year(10, 28, 16, total=54)), ("Subtotal Taxes", year(1, 1, 1, total=3))])
    funds = page("MONTH-END BALANCES (in millions)", [
        ("General Fund", year("n/a", "n/a", "1.5")), ("Grants Fund", year("(2.25)", "n/a", "-")),
        ("Consolidated Cash", year("1.5", "9", "n/a"))], total=False)
    debt = page("SHORT-TERM DEBT (in thousands)", [("TRAN", year("n/a", 5))], total=False)
    errata = "ERRATA (in thousands)\n   Aug\nGrants Fund ... 77\nWage Tax ... 999"
    text = "A TOWN\f" + "\f".join([receipts, funds, debt, errata])
    row = (7, 1, 2006, 4, dt.datetime(2006, 8, 1), text)
    empty = (8, 1, 2007, 1, None, None)
    got = missing_cell_repair(spark.createDataFrame([row, row, empty], REPORT_DOCUMENTS_SCHEMA), catalog(spark)).collect()
    assert len(got) == 10
    assert {(r.name, r.fiscal_month): r.amount for r in got} == {
        ("Wage Tax", 1): 0.004, ("Property Tax", 1): 0.005, ("Property Tax", 3): 0.008, ("Sales Tax", 2): 0.003,
        ("Sales Tax", 3): 0.001, ("General Fund", 1): 3.75, ("General Fund", 2): None, ("Grants Fund", 2): 0.077,
        ("Consolidated Cash", 3): 1.5, ("Tran", 1): None}


def test_sums_that_disagree_settle_nothing(spark):
    text = page("CASH RECEIPTS (in thousands)", [("Sales Tax", year("n/a", 2, total=5)), ("Wage Tax", year(1, 1, total=2)),
                                                 ("Total Cash Receipts", year(9, 3, total=12))])
    row = (7, 1, 2006, 4, None, "A TOWN\f" + text)
    got = missing_cell_repair(spark.createDataFrame([row], REPORT_DOCUMENTS_SCHEMA), catalog(spark)).collect()
    assert [(r.name, r.fiscal_month, r.amount) for r in got] == [("Sales Tax", 1, None)]


def day(text):
    return dt.datetime.fromisoformat(text)


FILED = [(1, 1, 2020, 1, day("2019-11-29")),  # just in time
         (2, 1, 2020, 2, day("2020-03-05")), (3, 1, 2020, 2, day("2020-04-01")),  # late, then amended
         (4, 2, 2020, 3, day("2020-04-20")), (5, 2, 2019, 4, day("2019-08-01")),  # an old one comes last
         (6, 3, 2020, 3, day("2020-08-29"))]  # moves the clock for all
ALERTS = {(1, 2020, 2): (day("2020-02-29"), day("2020-03-05")), (1, 2020, 3): (day("2020-05-30"), None),
          (1, 2020, 4): (day("2020-08-29"), None), (2, 2020, 1): (day("2019-11-29"), None),
          (2, 2020, 2): (day("2020-02-29"), None), (2, 2020, 4): (day("2020-08-29"), None),
          (3, 2020, 3): (day("2020-05-30"), day("2020-08-29")), (3, 2020, 4): (day("2020-08-29"), None)}


def alerts(frame):
    return {tuple(r)[:3]: tuple(r)[3:] for r in frame.collect()}


def test_overdue_reports_of_a_whole_table(spark):
    assert alerts(overdue_reports(reports(filings(spark, FILED)))) == ALERTS
    assert overdue_reports(reports(filings(spark, []))).collect() == []


def test_alerts_do_not_depend_on_arrival(spark, tmp_path):
    for run in range(2):
        source, work = str(tmp_path / f"in{run}"), str(tmp_path / f"work{run}")
        order = random.Random(run).sample(FILED, len(FILED))
        for k in range(0, len(order), 2):
            filings(spark, order[max(0, k - 1):k + 2]).write.mode("append").parquet(source)
            found = watch_reports(spark, source, work)
        assert alerts(found) == ALERTS
        log = spark.read.parquet(f"{work}/changes").orderBy("batch").collect()
        standing = {}
        for change in log:  # the log alone tells which alerts stand
            key = change[:3]
            assert (key in standing) == (change.change != "raised")
            standing[key] = change[3:5]
            if change.change == "removed":
                del standing[key]
        assert standing == ALERTS
        again = watch_reports(spark, source, work)
        assert alerts(again) == ALERTS and spark.read.parquet(f"{work}/changes").count() == len(log)


def test_cash_known_at_audit_uses_no_later_filing(spark):
    filed = [(1, 1, 2019, 4, day("2019-08-01")), (2, 1, 2019, 3, day("2019-09-01")), (3, 1, 2019, 4, day("2020-02-01")),
             (4, 1, 2018, 4, day("2018-08-01")), (5, 2, 2019, 4, day("2021-01-01"))]
    audits = [(1, 2019, 50.0, day("2019-12-01")), (1, 2019, 50.0, day("2019-12-01")), (1, 2019, 51.0, day("2020-02-01")),
              (1, 2018, float("nan"), day("2019-01-01")), (2, 2019, 7.0, day("2020-01-01"))]
    funds = [(i, 1, 2019, 4, month, value, None, None, None, None)
             for i, month, value in ((1, 6, 10.0), (1, 5, 99.0), (2, 6, 20.0), (3, 6, 30.0), (3, 6, 30.0), (4, 6, float("nan")))]
    book = ledger(spark, [(1, 2019, 4, "Fund Balance", "General Fund", 12, 30.0), (1, 2019, 3, "Fund Balance", "General Fund", 12, 1.0)])
    got = cash_known_at_audit(spark.createDataFrame(audits, ACCRUAL_SCHEMA), filings(spark, filed + filed[:1]),
                              statement(spark, "fund_balances", funds), book).collect()
    assert {(r.entity_id, r.fiscal_year, r.audited_at): tuple(r)[3:] for r in got} == {
        (1, 2019, day("2019-12-01")): (50.0, 1, 4, 10.0, 30.0), (1, 2019, day("2020-02-01")): (51.0, 3, 4, 30.0, 30.0),
        (1, 2018, day("2019-01-01")): (None, 4, 4, None, None), (2, 2019, day("2020-01-01")): (7.0, None, None, None, None)}
    assert len(got) == 4


def test_amendments_are_compared_cell_by_cell(spark, tmp_path):
    def receipts(filing, month, sales, total):
        lines = {"sales_tax": sales, "total_cash_receipts": total}
        return (filing, 1, 2020, 1, month, *[lines.get(c) for c in STATEMENT_LINES["receipts"]])

    filed = filings(spark, [(1, 1, 2020, 1, day("2019-10-01")), (2, 1, 2020, 1, day("2019-11-01")), (9, 2, 2020, 1, day("2019-11-01"))])
    rows = statement(spark, "receipts", [receipts(1, 7, 1.0, 5.0), receipts(1, 8, 1.0, float("nan")), receipts(2, 7, 1.0, 8.0),
                                         receipts(2, 7, 1.0, 8.0), receipts(2, 8, None, None), receipts(9, 7, 1.0, 1.0)])
    got = amendment_deltas(filed, {"receipts": rows}).collect()
    assert [tuple(r) for r in got] == [(2, 1, 2020, 1, 1, 3.0, 0.0, 2)]
    source = str(tmp_path / "source")
    filed.where("filing_id <> 2").write.parquet(f"{source}/filings")
    for table in STATEMENT_LINES:  # nothing was ever amended
        statement(spark, table, []).write.parquet(f"{source}/{table}")
    assert filing_stream_amendments(spark, source, str(tmp_path / "work")).collect() == []


def test_pages_are_repaired_a_few_at_a_time():
    """However many pages arrive at once, only some of them are held as Python objects."""
    cells = [{"name": "Property Taxes", "place": place, "missing": place == 3, "amount": None if place == 3 else 1}
             for place in range(12)] + [{"name": "Property Taxes", "place": 12, "missing": False, "amount": 15}]
    pages = pa.RecordBatch.from_pylist([
        {"filing_id": i, "entity_id": 1, "fiscal_year": 2020, "quarter": 1, "kind": "Revenue", "cells": cells}
        for i in range(1000)])
    repaired = list(_repair(iter([pages])))
    assert max(part.num_rows for part in repaired) <= 100
    rows = [row for part in repaired for row in part.to_pylist()]
    assert [(r["filing_id"], r["fiscal_month"], r["settled"]) for r in rows] == [(i, 4, 4) for i in range(1000)]
