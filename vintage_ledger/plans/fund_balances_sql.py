"""The fund balance reports stated in portable SQL (DuckDB dialect), for tests.

Default as-of vintage: FY2026 Q2.
"""

from ..operators.vintages_sql import (MONTH_NAMES_SQL, balance_by_quarter_select,
                                      balances_excluding_tran_select, compare_select,
                                      projection_accuracy_select)
from ..sources.ledger_sql import with_ledger

_FUND_NAME = """CASE col WHEN 'general_fund' THEN 'General Fund' WHEN 'grants_fund' THEN 'Grants Fund'
  WHEN 'total_capital_funds' THEN 'Total Capital Funds'
  WHEN 'consolidated_cash' THEN 'Consolidated Cash'
  WHEN 'general_fund_no_tran' THEN 'General Fund (No TRAN)'
  WHEN 'consolidated_cash_no_tran' THEN 'Consolidated Cash (No TRAN)' END"""
_MAIN = "('General Fund', 'Grants Fund', 'Total Capital Funds', 'Consolidated Cash')"
_MAIN_ORDER = """CASE name WHEN 'General Fund' THEN 1 WHEN 'Grants Fund' THEN 2
  WHEN 'Total Capital Funds' THEN 3 WHEN 'Consolidated Cash' THEN 4 END"""


def annual_balance_changes_select(year: int, quarter: int) -> str:
    return f"""
WITH hb AS ({balance_by_quarter_select(year, quarter)}),
l AS (UNPIVOT hb ON general_fund, grants_fund, total_capital_funds, consolidated_cash
      INTO NAME col VALUE v)
SELECT a.entity_id, {_FUND_NAME.replace('col', 'a.col')} AS name, a.fiscal_year, a.v - b.v AS change
FROM l a JOIN l b ON b.entity_id = a.entity_id AND b.col = a.col
                 AND b.fiscal_year = a.fiscal_year - 1"""


def quarter_revision_select(year: int, quarter: int, month: int) -> str:
    py, pq = (year - 1, 4) if quarter == 1 else (year, quarter - 1)
    return f"""
WITH c AS ({compare_select(year, quarter, py, pq)})
SELECT entity_id, name, current_amount, prior_amount, change, {_MAIN_ORDER} AS sort_order
FROM c WHERE kind = 'Fund Balance' AND fiscal_month = {month} AND name IN {_MAIN}
  AND (current_amount IS NOT NULL OR prior_amount IS NOT NULL)"""


def eoq_balances_select(year: int, quarter: int) -> str:
    return f"""
WITH hb AS ({balance_by_quarter_select(year, quarter)})
SELECT entity_id, {_FUND_NAME} AS name, fiscal_year, balance FROM (
  UNPIVOT hb ON general_fund, grants_fund, total_capital_funds, consolidated_cash
  INTO NAME col VALUE balance)"""


def eoq_balances_without_tran_select(year: int, quarter: int) -> str:
    return f"""
WITH b AS ({balances_excluding_tran_select(year, quarter)})
SELECT entity_id, {_FUND_NAME} AS name, fiscal_year, balance FROM (
  UNPIVOT b ON general_fund, grants_fund, total_capital_funds, consolidated_cash,
              general_fund_no_tran, consolidated_cash_no_tran
  INTO NAME col VALUE balance)"""


def this_year_vs_last_year_select(year: int, quarter: int) -> str:
    return f"""
WITH c AS ({compare_select(year, quarter, year - 1, 4)})
SELECT entity_id, name, fiscal_month, {MONTH_NAMES_SQL}[fiscal_month] AS month_name,
       current_amount, prior_amount, fiscal_month <= {3 * quarter} AS is_actual,
       fiscal_month >= {3 * quarter} AS in_projected_segment
FROM c WHERE kind = 'Fund Balance' AND name IN ('Consolidated Cash', 'General Fund')"""


def eoy_accuracy_select(year: int, quarter: int) -> str:
    return f"""
WITH a AS ({projection_accuracy_select(year, quarter, 'Fund Balance')})
SELECT entity_id, name, fiscal_year, error,
       CASE WHEN error >= 0 THEN error ELSE 0 END AS actual_higher,
       CASE WHEN error < 0 THEN error ELSE 0 END AS actual_lower
FROM a WHERE name IN ('General Fund', 'Consolidated Cash')"""


def _wrap(select: str) -> str:
    return with_ledger(f", q AS ({select}) SELECT * FROM q")


HISTORICAL_ANNUAL_BALANCE_CHANGES_SQL = _wrap(annual_balance_changes_select(2026, 2))
ACTUAL_BALANCE_VS_LAST_QUARTERS_PROJECTION_SQL = _wrap(quarter_revision_select(2026, 2, 6))
CHANGE_IN_EOY_BALANCE_PROJECTION_SQL = _wrap(quarter_revision_select(2026, 2, 12))
HISTORICAL_EOQ_BALANCES_SQL = _wrap(eoq_balances_select(2026, 2))
HISTORICAL_EOQ_BALANCES_WITHOUT_TRAN_SQL = _wrap(eoq_balances_without_tran_select(2026, 2))
THIS_YEAR_VS_LAST_YEAR_SQL = _wrap(this_year_vs_last_year_select(2026, 2))
HISTORICAL_ACCURACY_OF_EOY_PROJECTION_SQL = _wrap(eoy_accuracy_select(2026, 2))
