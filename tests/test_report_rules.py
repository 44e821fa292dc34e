"""Hand-worked values for rules of the quarterly reports that no other test pins down."""

from ledger_rows import ledger
from vintage_ledger import jobs
from vintage_ledger.functions.calendar import with_fiscal_calendar
from vintage_ledger.functions.labels import with_currency_labels
from vintage_ledger.operators import vintages as V
from vintage_ledger.operators.estimation import fund_balance_revisions
from vintage_ledger.plans import fund_balances as FB
from vintage_ledger.plans import general_fund as GF

FUND, REV = "Fund Balance", "Revenue"
GENERAL, CASH = "General Fund", "Consolidated Cash"


def test_accuracy_takes_june_of_balances_and_sums_flows(spark):
    rows = [(1, 2019, 2, FUND, GENERAL, 11, 70.0), (1, 2019, 2, FUND, GENERAL, 12, 10.0),
            (1, 2019, 4, FUND, GENERAL, 11, 80.0), (1, 2019, 4, FUND, GENERAL, 12, 13.0),
            (1, 2018, 2, FUND, GENERAL, 12, 10.0), (1, 2017, 4, FUND, GENERAL, 12, 10.0),  # one report missing
            (1, 2020, 2, FUND, GENERAL, 12, 1.0), (1, 2020, 4, FUND, GENERAL, 12, 2.0),  # this year is not over
            (1, 2019, 2, REV, "Sales Tax", 1, 5.0), (1, 2019, 2, REV, "Sales Tax", 12, 6.0),
            (1, 2019, 4, REV, "Sales Tax", 1, 5.0), (1, 2019, 4, REV, "Sales Tax", 12, 4.0)]
    balances = V.annual_projection_accuracy(ledger(spark, rows), (2020, 2)).collect()
    assert [tuple(r) for r in balances] == [(1, 2019, GENERAL, 10.0, 13.0, 3.0)]
    flows = V.annual_projection_accuracy(ledger(spark, rows), (2020, 2), REV).collect()
    assert [tuple(r) for r in flows] == [(1, 2019, "Sales Tax", 11.0, 9.0, -2.0)]


def test_balance_history_reads_the_quarters_last_month_of_its_own_report(spark):
    rows = [(1, year, quarter, FUND, GENERAL, month, 1000.0 * (year - 2018) + 100 * quarter + month)
            for year in (2019, 2020, 2021) for quarter in (1, 2, 4) for month in (3, 6, 12)]
    got = V.historical_balance_by_quarter(ledger(spark, rows), (2020, 2)).collect()
    assert {r.fiscal_year: (r.general_fund, r.grants_fund) for r in got} == {2019: (1206.0, None), 2020: (2206.0, None)}


def test_balance_changes_never_bridge_a_missing_year(spark):
    balances = spark.createDataFrame(
        [(1, 2017, 10.0, None), (1, 2019, 30.0, 5.0), (1, 2020, 35.0, None), (1, 2021, 31.0, 8.0)],
        "entity_id long, fiscal_year int, general_fund double, grants_fund double").selectExpr(
        "*", "cast(null as double) total_capital_funds", "cast(null as double) consolidated_cash")
    got = {tuple(r) for r in FB.historical_annual_balance_changes(balances).collect()}
    assert got == {(1, GENERAL, 2020, 5.0), (1, GENERAL, 2021, -4.0)}


def test_fund_revisions_name_the_span_of_complete_years(spark):
    band = spark.createDataFrame(
        [(1, 2016, 1.0, None, None, None), (1, 2017, 2.0, 20.0, None, None), (1, 2018, 3.0, 30.0, None, None),
         (1, 2019, None, 40.0, None, None), (1, 2020, 5.0, None, 44.0, 66.0),
         (2, 2018, 7.0, 70.0, None, None), (2, 2020, 8.0, None, None, None),  # nothing of last year
         (3, 2019, 9.0, 90.0, None, None)],  # nothing of this year
        "entity_id long, fiscal_year int, cash_balance double, accrual_balance double, lower_bound double, "
        "upper_bound double")
    got = {r.entity_id: tuple(r)[1:] for r in fund_balance_revisions(band, 2020).collect()}
    assert got == {1: (2017, 2018, 5.0, 44.0, 66.0, None, 40.0), 2: (2018, 2018, 8.0, None, None, None, None)}


def test_year_end_revision_reads_june_in_fund_order(spark):
    rows = [(1, 2020, quarter, FUND, name, month, value) for name, before, now in
            ((CASH, 50.0, 40.0), ("Grants Fund", None, 3.0), (GENERAL, 10.0, 12.5), ("Other Funds", 1.0, 2.0))
            for quarter, value in ((1, before), (2, now)) for month in (12,)]
    rows += [(1, 2020, 1, FUND, GENERAL, 6, 1.0), (1, 2020, 2, FUND, GENERAL, 6, 99.0)]
    got = FB.change_in_eoy_balance_projection(ledger(spark, rows), (2020, 2)).orderBy("sort_order").collect()
    assert [(r.name, r.current_amount, r.prior_amount, r.change) for r in got] == [
        (GENERAL, 12.5, 10.0, 2.5), ("Grants Fund", 3.0, None, None), (CASH, 40.0, 50.0, -10.0)]


def test_this_and_last_year_overlap_in_the_quarters_last_month(spark):
    rows = [(1, 2020, 2, FUND, GENERAL, month, float(month)) for month in (5, 6, 7)]
    rows += [(1, 2019, 4, FUND, GENERAL, month, 10.0 * month) for month in (5, 6, 7)]
    rows += [(1, 2019, 2, FUND, GENERAL, 6, -1.0), (1, 2020, 2, FUND, "Grants Fund", 6, 1.0)]
    got = FB.this_year_vs_last_year(ledger(spark, rows), (2020, 2)).orderBy("fiscal_month").collect()
    assert [tuple(r)[2:] for r in got] == [(5, "Nov", 5.0, 50.0, True, False), (6, "Dec", 6.0, 60.0, True, True),
                                           (7, "Jan", 7.0, 70.0, False, True)]


def test_a_report_never_shows_later_ones(spark):
    rows = [(1, 2020, quarter, REV, "Sales Tax", month, 10.0 * quarter + month) for quarter in (1, 2, 3) for month in (6, 7)]
    rows += [(1, 2021, 2, REV, "Sales Tax", 6, 0.0), (2, 2020, 3, REV, "Sales Tax", 6, 0.0)]

    class Stored:
        def ledger(self, *_, **__):
            return ledger(spark, rows)

    got = jobs.report_vintage(spark, Stored(), (2020, 2)).collect()
    assert {(r.entity_id, r.fiscal_year, r.quarter, r.fiscal_month, r.amount, r.is_actual) for r in got} == {
        (1, 2020, 2, 6, 26.0, True), (1, 2020, 2, 7, 27.0, False)}


def test_fiscal_calendar_of_all_twelve_months(spark):
    rows = [(1, 2020, 4, REV, "Sales Tax", month, 0.0) for month in range(1, 13)]
    got = with_fiscal_calendar(ledger(spark, rows)).orderBy("fiscal_month").collect()
    assert [tuple(r)[6:] for r in got] == [
        (7, 2019, "Jul", 1, False), (8, 2019, "Aug", 1, False), (9, 2019, "Sep", 1, True),
        (10, 2019, "Oct", 2, False), (11, 2019, "Nov", 2, False), (12, 2019, "Dec", 2, True),
        (1, 2020, "Jan", 3, False), (2, 2020, "Feb", 3, False), (3, 2020, "Mar", 3, True),
        (4, 2020, "Apr", 4, False), (5, 2020, "May", 4, False), (6, 2020, "Jun", 4, True)]


def test_history_can_end_with_a_chosen_year(spark):
    rows = [(1, year, 4, kind, name, 1, 4.0) for year in (2019, 2020) for kind, name in (
        (REV, "Total Cash Receipts"), ("Spending", "Total Disbursements"), ("Balance Sheet", "TRAN"))]
    for report in (GF.historical_monthly_cash_flows, GF.annual_tran):
        assert {r.fiscal_year for r in report(ledger(spark, rows)).collect()} == {2019, 2020}
        assert [r.fiscal_year for r in report(ledger(spark, rows), 2019).collect()] == [2019]


def test_money_labels_take_another_unit(spark):
    rows = [(1, 2020, 4, REV, "Sales Tax", 1, -12.0), (1, 2020, 4, REV, "Sales Tax", 2, 1200.0)]
    got = with_currency_labels(ledger(spark, rows), suffix=" mn").orderBy("fiscal_month").collect()
    assert [(r.amount_label, r.label_b) for r in got] == [("-$12 mn", "-$12 mn"), ("$1,200 mn", "$1.2B")]
