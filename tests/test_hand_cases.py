"""Hand-worked cases on small ledgers built here, covering the edge rules."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException

from ledger_rows import catalog, filings, ledger, statement
from vintage_ledger.functions.calendar import month_end, with_actual_flags
from vintage_ledger.functions.labels import money_label, money_label_billions, vintage_labels
from vintage_ledger.model import AsOf
from vintage_ledger.operators import estimation as E
from vintage_ledger.operators import vintages as V
from vintage_ledger.plans import fund_balances as FB
from vintage_ledger.plans import general_fund as GF
from vintage_ledger.plans import analytics as A
from vintage_ledger.sources.accruals import accrual_balance_load
from vintage_ledger.sources.ledger import build_ledger

FB_, BS, REV, SPD = "Fund Balance", "Balance Sheet", "Revenue", "Spending"


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()] if order else \
        [r.asDict() for r in df.collect()]


def test_month_end_dates_across_leap_year(spark):
    df = spark.createDataFrame([(2020, 1), (2020, 8), (2020, 12)], "fiscal_year int, fiscal_month int")
    got = [r[0] for r in df.select(month_end("fiscal_year", "fiscal_month")).collect()]
    assert got == [dt.date(2019, 7, 31), dt.date(2020, 2, 29), dt.date(2020, 6, 30)]


def test_actual_and_projected_segment_overlap(spark):
    lg = ledger(spark, [(1, 2020, 2, REV, "x", m, 1.0) for m in (5, 6, 7)]
                + [(1, 2020, 4, REV, "x", m, 1.0) for m in (11, 12)])
    got = {(r.quarter, r.fiscal_month): (r.is_actual, r.in_projected_segment)
           for r in with_actual_flags(lg).collect()}
    assert got[(2, 5)] == (True, False)
    assert got[(2, 6)] == (True, True)
    assert got[(2, 7)] == (False, True)
    assert got[(4, 11)] == (True, False)
    assert got[(4, 12)] == (True, True)


def test_vintage_tags_roll_back_from_q1(spark):
    v = spark.createDataFrame([(2000, 1), (2008, 3)], "fiscal_year int, quarter int")
    got = {r.fiscal_year: r for r in vintage_labels(v).collect()}
    assert (got[2000].vintage_tag, got[2000].prior_tag) == ("FY00 Q1", "FY99 Q4")
    assert (got[2008].year_tag, got[2008].prior_fiscal_year, got[2008].prior_quarter) == \
        ("FY08", 2008, 2)


def test_money_labels(spark):
    df = spark.createDataFrame([(1234.5,), (-0.04,), (0.0,), (None,), (2.5,)], "x double")
    plus = [r[0] for r in df.select(money_label("x", 0, True)).collect()]
    assert plus == ["+$1,234M", "-$0M", "$0M", None, "+$2M"]
    billions = [r[0] for r in df.select(money_label_billions("x")).collect()]
    assert billions == ["$1.2B", "-$0M", "$0M", None, "$2M"]


def test_balances_without_tran(spark):
    lg = ledger(spark, [
        (1, 2020, 2, FB_, "General Fund", 6, 500.0),
        (1, 2020, 2, BS, "TRAN", 2, 100.0),
        (1, 2020, 2, BS, "TRAN", 12, -100.0),
        (1, 2020, 4, FB_, "General Fund", 12, 300.0),
        (1, 2020, 4, BS, "TRAN", 2, 100.0),
        (1, 2020, 4, BS, "TRAN", 12, -100.0),
    ])
    q2 = V.balances_excluding_tran(lg, AsOf(2020, 2)).collect()[0]
    q4 = V.balances_excluding_tran(lg, AsOf(2020, 4)).collect()[0]
    assert q2.general_fund_no_tran == 400.0 and q4.general_fund_no_tran == 300.0
    series = {r.name for r in FB.historical_eoq_balances_without_tran(
        V.balances_excluding_tran(lg, AsOf(2020, 2))).collect()}
    assert series == {"General Fund", "General Fund (No TRAN)"}


def test_projected_and_actual_change(spark):
    def year(y, q, total):
        return [(1, y, q, REV, "Total Cash Receipts", 1, total)]
    lg = ledger(spark, year(2019, 4, 100.0) + year(2020, 2, 110.0) + year(2020, 4, 104.0))
    later = V.actual_vs_projected_changes(lg, AsOf(2021, 2)).where("fiscal_year = 2020").collect()
    assert (later[0].projected_change, later[0].actual_change) == (10.0, 4.0)
    now = V.actual_vs_projected_changes(lg, AsOf(2020, 2)).collect()
    assert (now[0].projected_change, now[0].actual_change) == (10.0, None)


def test_accrual_band_textbook_example(spark):
    cash = [(1, y, 4, FB_, "General Fund", 12, c) for y, c in
            [(2016, 100.0), (2017, 200.0), (2018, 300.0), (2019, 400.0), (2020, 500.0)]]
    acc = spark.createDataFrame(
        [(1, y, a, dt.datetime(y + 1, 1, 1)) for y, a in
         [(2016, 60.0), (2017, 90.0), (2018, 160.0), (2019, 190.0), (2020, 999.0)]],
        "entity_id long, fiscal_year int, accrual_balance double, audited_at timestamp_ntz")
    band = E.cash_to_accrual_band(ledger(spark, cash), accrual_balance_load(acc), 2020)
    r = band.where("fiscal_year = 2020").collect()[0]
    assert r.accrual_balance is None
    assert math.isclose(r.estimate, 240.0) and math.isclose(r.lower_bound, 200.0, rel_tol=1e-9) \
        and math.isclose(r.upper_bound, 280.0, rel_tol=1e-9)
    backtest = E.cash_to_accrual_band_all_years(ledger(spark, cash), accrual_balance_load(acc), 2.0)
    b = backtest.where("fiscal_year = 2020").collect()[0]
    assert math.isclose(b.estimate, 240.0) and b.inside_band is False


def test_accrual_band_degenerate_fits(spark):
    cash = [(1, y, 4, FB_, "General Fund", 12, 100.0) for y in (2016, 2017, 2018, 2019)]
    acc = spark.createDataFrame(
        [(1, y, float(y), dt.datetime(2021, 1, 1)) for y in (2016, 2017, 2018)],
        "entity_id long, fiscal_year int, accrual_balance double, audited_at timestamp_ntz")
    r = E.cash_to_accrual_band(ledger(spark, cash), accrual_balance_load(acc), 2019) \
        .where("fiscal_year = 2019").collect()[0]
    assert (r.estimate, r.lower_bound, r.upper_bound) == (None, None, None)


def test_annual_tran_halves_and_propagates_null(spark):
    lg = ledger(spark, [(1, 2018, 4, BS, "TRAN", 2, 175.5), (1, 2018, 4, BS, "TRAN", 12, -175.5),
                        (1, 2019, 4, BS, "TRAN", 2, 100.0),
                        (1, 2020, 4, BS, "TRAN", 2, 100.0), (1, 2020, 4, BS, "TRAN", 5, None),
                        (1, 2020, 4, BS, "TRAN", 12, -100.0)])
    got = {r.fiscal_year: r.borrowed for r in GF.annual_tran(lg).collect()}
    assert got == {2018: 175, 2019: 50, 2020: None}


def test_quarter_totals_growth_and_zero_base(spark):
    def rows_for(entity, cur, prior):
        out = []
        for i, (c, p) in enumerate(zip(cur, prior)):
            out.append((entity, 2020, 2, REV, "Total Cash Receipts", 4 + i, c))
            out.append((entity, 2019, 4, REV, "Total Cash Receipts", 4 + i, p))
        return out
    lg = ledger(spark, rows_for(1, (110.0, 120.0, 130.0), (100.0, 100.0, 100.0))
                + rows_for(2, (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)))
    got = {r.entity_id: r for r in GF.quarter_totals_vs_last_year(
        GF.monthly_actuals_this_quarter(lg, AsOf(2020, 2))).collect()}
    assert (got[1].current_total, got[1].change, got[1].growth_pct, got[1].direction) == \
        (360.0, 60.0, 20.0, "more")
    assert (got[2].change, got[2].growth_pct, got[2].direction) == (0.0, None, "more")


def test_annual_changes_never_bridge_a_gap(spark):
    lg = ledger(spark, [(1, y, 4, REV, "Wage Tax", 1, t) for y, t in
                        [(2017, 10.0), (2019, 30.0)]] + [(1, 2020, 2, REV, "Wage Tax", 1, 35.0)])
    out = GF.annual_changes(V.annual_general_fund_totals(lg, AsOf(2020, 2)), REV, AsOf(2020, 2))
    assert [(r.fiscal_year, r.change) for r in out.collect()] == [(2020, 5.0)]


def test_revision_matrix_annual_and_order(spark):
    cur, pri = (1, 2020, 2), (1, 2020, 1)
    lg = ledger(spark, [
        (*cur, REV, "A", 1, 10.0), (*cur, REV, "A", 2, 20.0),
        (*pri, REV, "A", 1, 7.0), (*pri, REV, "A", 2, None),
        (*cur, REV, "B", 1, 5.0), (*cur, REV, "C", 1, 1.0), (*cur, REV, "Z", 1, 5.0),
    ])
    out = {r.name: r for r in GF.revenue_changes_since_last_quarter(lg, AsOf(2020, 2)).collect()}
    assert (out["A"].change_jul, out["A"].change_aug, out["A"].change_annual) == (3.0, None, 3.0)
    assert out["B"].change_jul is None and out["B"].change_annual == 0.0
    assert [n for n, _ in sorted(((n, r.sort_order) for n, r in out.items()),
                                 key=lambda x: x[1])] == ["C", "B", "Z", "A"]


def test_eoy_error_split(spark):
    acc = spark.createDataFrame([(1, "General Fund", 2000 + i, e) for i, e in
                                 enumerate([5.0, 0.0, -3.0, None])],
                                "entity_id long, name string, fiscal_year int, error double")
    got = [(r.actual_higher, r.actual_lower, r.error) for r in
           FB.historical_accuracy_of_eoy_projection(acc).orderBy("fiscal_year").collect()]
    assert got == [(5.0, 0.0, 5.0), (0.0, 0.0, 0.0), (0.0, -3.0, -3.0), (0.0, 0.0, None)]


def test_fund_revisions_drop_unlisted_and_missing_funds(spark):
    lg = ledger(spark, [(1, 2020, q, FB_, n, 6, float(q)) for q in (1, 2)
                        for n in ("General Fund", "Total Capital Funds", "Consolidated Cash",
                                  "Other Funds")])
    out = FB.actual_balance_vs_last_quarters_projection(lg, AsOf(2020, 2))
    assert out.count() == 3


def test_q1_revisions_raise(spark):
    lg = ledger(spark, [(1, 2020, 1, FB_, "General Fund", 3, 1.0)])
    with pytest.raises(ValueError):
        FB.actual_balance_vs_last_quarters_projection(lg, AsOf(2020, 1))
    with pytest.raises(ValueError):
        FB.change_in_eoy_balance_projection(lg, AsOf(2020, 1))


def test_later_vintages_do_not_change_results(spark):
    base = [(1, 2020, q, REV, "Total Cash Receipts", m, float(q * m)) for q in (1, 2)
            for m in range(1, 13)] + [(1, 2019, 4, REV, "Total Cash Receipts", m, 1.0)
                                      for m in range(1, 13)]
    later = base + [(1, 2020, q, REV, "Total Cash Receipts", m, 999.0) for q in (3, 4)
                    for m in range(1, 13)]
    v = AsOf(2020, 2)
    for op in (V.compare_to_last_quarter, V.annual_general_fund_totals,
               V.actual_vs_projected_changes, V.compare_to_last_year):
        a = sorted(map(tuple, op(ledger(spark, base), v).collect()))
        b = sorted(map(tuple, op(ledger(spark, later), v).collect()))
        assert a == b, op.__name__


def test_ledger_build_collapses_copies_and_nan(spark):
    fl = filings(spark, [(10, 1, 2020, 2, dt.datetime(2020, 1, 5)),
                         (11, 1, 2020, 2, dt.datetime(2020, 2, 5)),
                         (11, 1, 2020, 2, dt.datetime(2020, 2, 5))])
    row = (11, 1, 2020, 2, 7, 1.0, 2.0, float("nan"), None, 0.0, 0.0, 0.0, 0.0, 3.0)
    rec = statement(spark, "receipts", [row, row,
                                        (10, 1, 2020, 2, 7, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0,
                                         9.0, 9.0)])
    out = build_ledger(fl, {"receipts": rec}, catalog(spark), kinds=[REV])
    got = {r.name: r.amount for r in out.collect()}
    assert len(got) == 9 and out.count() == 9
    assert got["Property Tax"] == 1.0 and got["Business Tax"] is None and got["Sales Tax"] is None
    assert {r.fiscal_month for r in out.collect()} == {1}


def test_ledger_build_fails_on_conflicting_rows(spark):
    fl = filings(spark, [(11, 1, 2020, 2, dt.datetime(2020, 2, 5))])
    rec = statement(spark, "receipts", [
        (11, 1, 2020, 2, 7, 1.0, 2.0, 3.0, 4.0, 0.0, 0.0, 0.0, 0.0, 10.0),
        (11, 1, 2020, 2, 7, 1.0, 2.0, 3.0, 4.0, 0.0, 0.0, 0.0, 0.0, 11.0)])
    with pytest.raises(PySparkException):
        build_ledger(fl, {"receipts": rec}, catalog(spark), kinds=[REV]).collect()


def test_accrual_restatement_latest_wins(spark):
    acc = spark.createDataFrame([
        (1, 2020, 5.0, dt.datetime(2021, 1, 1)), (1, 2020, 7.0, dt.datetime(2022, 1, 1)),
        (1, 2020, 7.0, dt.datetime(2022, 1, 1)), (1, 2020, None, dt.datetime(2022, 1, 1)),
        (1, 2021, None, dt.datetime(2022, 6, 1))],
        "entity_id long, fiscal_year int, accrual_balance double, audited_at timestamp_ntz")
    got = {r.fiscal_year: (r.accrual_balance, r.restated)
           for r in accrual_balance_load(acc).collect()}
    assert got == {2020: (7.0, True), 2021: (None, False)}


def test_cash_low_point_ties_to_earlier_month(spark):
    lg = ledger(spark, [(1, 2020, 2, FB_, "General Fund", m, b) for m, b in
                        [(1, 50.0), (2, 20.0), (3, 20.0), (4, None)]]
                + [(1, 2020, 2, BS, "TRAN", 1, 40.0), (1, 2020, 2, BS, "TRAN", 3, -40.0)])
    r = A.cash_low_point(lg, AsOf(2020, 2)).collect()[0]
    assert (r.low_balance, r.low_month) == (20.0, 2)
    assert (r.low_balance_no_tran, r.low_month_no_tran, r.months_negative_no_tran) == \
        (-20.0, 2, 1)


def test_balance_matrix_drops_all_null_fund(spark):
    lg = ledger(spark, [(1, 2020, q, FB_, n, 6, (None if n == "Grants Fund" else 1.0 * q))
                        for q in (1, 2) for n in ("General Fund", "Grants Fund")])
    out = GF.balance_changes_since_last_quarter(lg, AsOf(2020, 2))
    assert [(r.name, r.sort_order, r.change_dec) for r in out.collect()] == \
        [("General Fund", 3, 1.0)]


def test_monthly_cash_flows_need_both_totals(spark):
    lg = ledger(spark, [(1, 2020, 4, REV, "Total Cash Receipts", 1, 5.0),
                        (1, 2020, 4, REV, "Total Cash Receipts", 2, 5.0),
                        (1, 2020, 4, SPD, "Total Disbursements", 2, 4.0)])
    out = GF.historical_monthly_cash_flows(lg).collect()
    assert [(r.month_end, r.month_label) for r in out] == [(dt.date(2019, 8, 31), "08/19")]


def test_direction_flat(spark):
    t = spark.createDataFrame([(1, 2020, REV, "Total Cash Receipts", 5.0),
                               (1, 2020, SPD, "Total Disbursements", 5.0)],
                              "entity_id long, fiscal_year int, kind string, name string, total double")
    assert GF.historical_annual_cash_flows(t).collect()[0].direction == "flat"


def test_excluded_vintages_are_left_out(spark):
    ch = spark.createDataFrame([(1, 2015, REV, "Total Cash Receipts", 1.0, 2.0),
                                (2, 2015, REV, "Total Cash Receipts", 1.0, 2.0)],
                               "entity_id long, fiscal_year int, kind string, name string, "
                               "projected_change double, actual_change double")
    ex = spark.createDataFrame([(1, 2015, 1), (2, 2015, 2)],
                               "entity_id long, fiscal_year int, quarter int")
    out = GF.projection_accuracy_of(ch, "Total Cash Receipts", AsOf(2020, 1), ex)
    assert [r.entity_id for r in out.collect()] == [2]


def test_rollup_margins(spark):
    present = spark.createDataFrame([(1,), (2,), (3,)], "entity_id long")
    types = spark.createDataFrame([(1, "city", "R1"), (2, "city", "R2"), (3, "county", "R1")],
                                  "entity_id long, entity_type string, region_code string")
    totals = spark.createDataFrame([(i, 2020, REV, "Total Cash Receipts", 10.0 * i)
                                    for i in (1, 2, 3)],
                                   "entity_id long, fiscal_year int, kind string, name string, "
                                   "total double")
    bal = spark.createDataFrame([(1, 2020, None)], "entity_id long, fiscal_year int, "
                                "general_fund double")
    out = A.group_cash_rollup(present, totals, bal, types, AsOf(2020, 2))
    got = {(r.entity_type, r.region_code): (r.is_subtotal, r.is_total, r.entity_count, r.revenue,
                                            r.general_fund) for r in out.collect()}
    assert got[(None, None)] == (False, True, 3, 60.0, None)
    assert got[("city", None)] == (True, False, 2, 30.0, None)
    assert got[("county", "R1")] == (False, False, 1, 30.0, None)


def test_year_end_cash_uses_final_reports_only(spark):
    lg = ledger(spark, [(1, 2020, 3, FB_, "General Fund", 12, 1.0),
                        (1, 2020, 4, FB_, "General Fund", 12, 2.0)])
    assert [r.cash_balance for r in E.year_end_cash(lg).collect()] == [2.0]


def test_scan_columns_are_pruned(spark, data_root):
    import os
    from vintage_ledger import jobs
    plan = jobs.annual_tran(spark, os.path.join(data_root, "sf0.001"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<filing_id:bigint,entity_id:bigint,fiscal_year:int,quarter:int," \
           "month:int,tran:double>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_vintage_filter_reaches_filings_scan(spark, data_root):
    import os
    from vintage_ledger import jobs
    plan = jobs.report_vintage(spark, os.path.join(data_root, "sf0.001"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "EqualTo(fiscal_year,2026)" in plan and "EqualTo(quarter,2)" in plan


def test_cluster_settings_size_the_shuffle():
    from vintage_ledger.session import cluster_settings, shuffle_partitions
    assert shuffle_partitions(1) == 200
    assert shuffle_partitions(100 * 2 ** 40) == 409600
    assert cluster_settings(2 ** 40)["spark.sql.shuffle.partitions"] == "4096"
