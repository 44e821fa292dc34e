"""Hand-worked cash risks, borrowing needs and outlooks that add up."""

import pytest

from ledger_rows import ledger
from vintage_ledger import jobs
from vintage_ledger.plans import outlook as O

FUND, REV, SPD, BS = "Fund Balance", "Revenue", "Spending", "Balance Sheet"
GENERAL, RECEIPTS, DISBURSEMENTS = "General Fund", "Total Cash Receipts", "Total Disbursements"


def test_shortfalls_replay_the_errors_of_earlier_years(spark):
    rows = [(1, 2020, 2, FUND, GENERAL, 6, -50.0), (1, 2020, 2, FUND, GENERAL, 7, 5.0),
            (1, 2020, 2, FUND, GENERAL, 8, 3.0), (1, 2020, 2, FUND, GENERAL, 9, None)]
    for year, month, shown, final in ((2017, 7, 10.0, 4.0), (2017, 8, 10.0, 6.0), (2018, 7, 1.0, 2.0),
                                      (2018, 8, 1.0, None), (2018, 9, 9.0, 0.0), (2019, 9, 9.0, 0.0)):
        rows += [(1, year, 2, FUND, GENERAL, month, shown), (1, year, 4, FUND, GENERAL, month, final)]
    rows += [(2, 2020, 2, FUND, GENERAL, 12, 1.0), (2, 2019, 2, FUND, GENERAL, 12, 1.0),
             (3, 2020, 2, FUND, GENERAL, 12, None), (4, 2019, 4, FUND, GENERAL, 12, 1.0)]
    got = {r.entity_id: tuple(r)[1:] for r in O.cash_shortfall_risk(ledger(spark, rows), (2020, 2)).collect()}
    assert got == {1: (3.0, 2, 1, 0.5, -1.0, 7), 2: (1.0, 0, 0, None, None, None)}
    with pytest.raises(ValueError):
        O.cash_shortfall_risk(ledger(spark, rows), (2020, 4))


def test_borrowing_need_follows_the_months_of_earlier_years(spark):
    """Receipts come in December only, disbursements are even, so cash is lowest in November."""
    rows = []
    for year, quarter, even in ((2019, 4, 1.0), (2020, 2, 2.0)):
        for month in range(1, 13):
            rows += [(1, year, quarter, SPD, DISBURSEMENTS, month, even),
                     (1, year, quarter, REV, RECEIPTS, month, 12 * even if month == 6 else 0.0)]
    rows += [(1, 2020, 2, FUND, GENERAL, 12, 7.0), (1, 2020, 2, BS, "TRAN", 3, 4.0), (1, 2020, 2, BS, "TRAN", 4, None),
             (2, 2020, 2, FUND, GENERAL, 12, 7.0), (2, 2020, 2, REV, RECEIPTS, 1, 7.0)]
    report = ledger(spark, rows)
    assert [tuple(r) for r in O.next_year_borrowing_need(report, (2020, 2)).collect()] == [(1, 3.0, -7.0, 5, 7.0)]
    assert [tuple(r) for r in O.next_year_borrowing_need(report, (2020, 2), disbursements_growth=-0.9).collect()] == [
        (1, 3.0, 2.0, 5, 0.0)]


def test_lines_move_by_their_past_errors_until_they_add_up(spark):
    """Squared errors are 1 for each tax and 2 for the total, which expects 4 too much."""
    def line(entity, kind, name, now, *errors):
        rows = [(entity, 2020, 2, kind, name, 12, now)]
        for k, error in enumerate(errors):
            rows += [(entity, 2018 + k, 2, kind, name, 12, 10.0), (entity, 2018 + k, 4, kind, name, 12, 10.0 + error)]
        return rows

    root = 2 ** 0.5
    spending = (SPD, "Debt Service", 5.0, 0.0), (SPD, DISBURSEMENTS, 5.0, 0.0)
    rows = (line(1, REV, "Sales Tax", 10.0, 1.0, -1.0) + line(1, REV, "Property Tax", 10.0, -1.0, 1.0)
            + line(1, REV, RECEIPTS, 24.0, root, -root) + line(1, FUND, GENERAL, 3.0)
            + line(2, REV, "Sales Tax", 10.0, 1.0, -1.0) + line(2, REV, RECEIPTS, 12.0, 1.0, -1.0)
            + line(2, FUND, GENERAL, 3.0, 1.0, -1.0)
            + line(3, REV, "Sales Tax", 10.0, 0.0) + line(3, REV, RECEIPTS, 12.0, 0.0)
            + line(4, REV, "Sales Tax", 10.0) + line(4, REV, RECEIPTS, 10.0, 0.0))
    for entity in (1, 2):
        rows += [r for s in spending for r in line(entity, *s)]
    got = {}
    for r in O.reconciled_outlook(ledger(spark, rows), (2020, 2)).collect():
        got.setdefault(r.entity_id, {})[r.name] = r.reconciled
    assert got[1].pop(GENERAL) is None
    assert got[1] == pytest.approx({"Sales Tax": 11, "Property Tax": 11, RECEIPTS: 22, "Debt Service": 5,
                                    DISBURSEMENTS: 5})
    # Tax x, total x and fund x - 9 cost (x - 10)^2 + (x - 12)^2 + (x - 12)^2, least at 34/3.
    assert got[2] == pytest.approx({"Sales Tax": 34 / 3, RECEIPTS: 34 / 3, GENERAL: 7 / 3, "Debt Service": 5,
                                    DISBURSEMENTS: 5})
    assert set(got[3].values()) == set(got[4].values()) == {None}


def test_reconciled_outlook_adds_up_over_all_entities(spark, data_root):
    lines = jobs.reconciled_outlook(spark, f"{data_root}/sf0.001").toPandas()
    assert lines.reconciled.notna().any()
    known = lines[lines.reconciled.notna() & (lines.kind != FUND)]
    for _, rows in known.groupby(["entity_id", "kind"]):
        is_total = rows.name.isin([RECEIPTS, DISBURSEMENTS])
        assert rows.reconciled[is_total].sum() == pytest.approx(rows.reconciled[~is_total].sum(), abs=1e-4)
