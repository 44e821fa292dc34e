"""Hand-worked year-end outlooks, revision bridges, peer ranks and parsed report documents."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from ledger_rows import catalog, ledger
from vintage_ledger.model import REPORT_DOCUMENTS_SCHEMA
from vintage_ledger.plans import analytics as A
from vintage_ledger.plans import outlook as O
from vintage_ledger.sources.documents import parsed_statements, source_report_parsing

FUND, REV, SPD, BS = "Fund Balance", "Revenue", "Spending", "Balance Sheet"


def test_outlook_adds_past_errors_to_the_projection(spark):
    rows = []
    for year, first, final in ((2017, 10.0, 12.0), (2018, 10.0, 9.0), (2019, 10.0, None)):
        rows += [(1, year, 2, FUND, "General Fund", 12, first), (1, year, 4, FUND, "General Fund", 12, final)]
    rows += [(1, 2020, 2, FUND, "General Fund", 12, 20.0), (1, 2020, 4, FUND, "General Fund", 12, 99.0),
             (1, 2020, 2, REV, "Total Cash Receipts", 1, 3.0), (1, 2020, 2, REV, "Total Cash Receipts", 2, None),
             (1, 2019, 4, REV, "Total Cash Receipts", 1, 5.0), (2, 2019, 2, SPD, "Total Disbursements", 1, 5.0)]
    got = {(r.entity_id, r.name): tuple(r)[2:] for r in O.year_end_outlook(ledger(spark, rows), (2020, 2)).collect()}
    assert got == {(1, "General Fund"): (20.0, 2, 20.5, 19.0, 22.0),
                   (1, "Total Cash Receipts"): (3.0, 0, None, None, None)}
    with pytest.raises(ValueError):
        O.year_end_outlook(ledger(spark, rows), (2020, 4))


def test_bridge_effects_add_up_to_the_revision(spark):
    def both(entity, kind, name, month, before, now):
        return [(entity, 2020, 1, kind, name, month, before), (entity, 2020, 2, kind, name, month, now)]

    rows = (both(1, FUND, "General Fund", 12, 10.0, 14.0) + both(1, FUND, "General Fund", 11, 1.0, 9.0)
            + both(1, REV, "Sales Tax", 1, 1.0, 4.0) + both(1, REV, "Sales Tax", 2, None, 4.0)
            + both(1, REV, "Total Cash Receipts", 1, 1.0, 50.0) + both(1, SPD, "Debt Service", 1, 5.0, 3.0)
            + both(1, BS, "TRAN", 3, 0.0, -2.0) + both(1, BS, "Other Short-Term Debt", 3, 0.0, 7.0)
            + both(2, FUND, "General Fund", 12, 3.0, 3.0) + both(3, REV, "Sales Tax", 1, 1.0, 4.0))
    got = {(r.entity_id, r.name): (r.effect, r.balance_revision)
           for r in O.year_end_revision_bridge(ledger(spark, rows), (2020, 2)).collect()}
    assert got == {(1, "Sales Tax"): (3.0, 4.0), (1, "Debt Service"): (2.0, 4.0), (1, "TRAN"): (-2.0, 4.0),
                   (1, "Unexplained"): (1.0, 4.0), (2, "Unexplained"): (0.0, 0.0)}
    with pytest.raises(ValueError):
        O.year_end_revision_bridge(ledger(spark, rows), (2020, 1))


def test_peer_rank_with_ties_and_single_peers(spark):
    growth = {1: 10.0, 2: 10.0, 3: 10.04, 4: -5.0, 5: 300.0, 6: 1.0}
    totals = spark.createDataFrame(
        [(e, y, REV, "Total Cash Receipts", 100.0 + (g if y == 2020 else 0)) for e, g in growth.items()
         for y in (2019, 2020)], "entity_id long, fiscal_year int, kind string, name string, total double")
    types = spark.createDataFrame([(e, "county" if e == 6 else "city") for e in growth],
                                  "entity_id long, entity_type string")
    got = {r.entity_id: (r.peer_count, r.growth_rank, r.pct_rank)
           for r in A.peer_growth_rank(totals, types, (2020, 2)).collect()}
    assert got == {5: (5, 1, 1.0), 3: (5, 2, 0.75), 1: (5, 3, 0.25), 2: (5, 3, 0.25), 4: (5, 5, 0.0), 6: (1, 1, 0.0)}


#: A short report made up for the test.
REPORT = """SOMEWHERE
Notes: Sales Tax 5
\fCASH RECEIPTS (IN THOUSANDS)
                      Jul        Aug
SALES TAX* .....    1,234       (56)
Subtotal Taxes      1,234       (56)

                      Jan      Total
Sales Tax               -      1,178
Property Tax          n/a        n/a

Notes: Sales Tax rose
\fMONTH-END BALANCES (in millions)
                      Jul        Aug
General Fund          1.5      (2.5)
\fERRATA (in thousands)
                      Aug
Sales Tax              56
                      Aug
Sales Tax              57
"""


def test_report_documents_become_statement_rows(spark):
    day = dt.datetime(2006, 1, 1)
    rows = [(7, 1, 2006, 2, day, REPORT), (7, 1, 2006, 2, day, REPORT), (8, 1, 2006, 3, day, None),
            (9, 1, 2006, 4, day, "")]
    parsed = source_report_parsing(spark.createDataFrame(rows, REPORT_DOCUMENTS_SCHEMA), catalog(spark))
    got = {r.month: (r.filing_id, r.sales_tax, r.property_tax, r.general_fund) for r in parsed.collect()}
    assert got == {7: (7, 1.234, None, 1.5), 8: (7, 0.057, None, -2.5), 1: (7, 0.0, None, None)}
    receipts = parsed_statements(parsed)["receipts"]
    assert receipts.schema["sales_tax"].dataType == T.DoubleType() and "general_fund" not in receipts.columns
