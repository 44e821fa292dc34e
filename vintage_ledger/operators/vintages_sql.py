"""The vintage operators stated in portable SQL (DuckDB dialect), for tests.

Each ``*_SQL`` constant is a complete statement over views named after the
source tables, at the default as-of vintage FY2026 Q2 (FY2026 Q4 for the
year-end estimators).  The ``*_select`` helpers return a SELECT over the CTE
``ledger`` for any vintage, so reports can embed them.
"""

from ..sources.ledger_sql import with_ledger

MONTH_NAMES_SQL = "['Jul','Aug','Sep','Oct','Nov','Dec','Jan','Feb','Mar','Apr','May','Jun']"


def compare_select(year: int, quarter: int, prior_year: int, prior_quarter: int) -> str:
    return f"""
SELECT coalesce(c.entity_id, p.entity_id) AS entity_id, coalesce(c.kind, p.kind) AS kind,
       coalesce(c.name, p.name) AS name, coalesce(c.fiscal_month, p.fiscal_month) AS fiscal_month,
       c.amount AS current_amount, p.amount AS prior_amount, c.amount - p.amount AS change
FROM (SELECT * FROM ledger WHERE fiscal_year = {year} AND quarter = {quarter}) c
FULL OUTER JOIN (SELECT * FROM ledger WHERE fiscal_year = {prior_year} AND quarter = {prior_quarter}) p
  ON c.entity_id = p.entity_id AND c.kind = p.kind AND c.name = p.name
 AND c.fiscal_month = p.fiscal_month"""


def annual_totals_select(year: int, quarter: int) -> str:
    return f"""
SELECT entity_id, fiscal_year, kind, name, coalesce(sum(amount), 0) AS total
FROM ledger
WHERE kind IN ('Revenue', 'Spending')
  AND ((fiscal_year < {year} AND quarter = 4) OR (fiscal_year = {year} AND quarter = {quarter}))
GROUP BY entity_id, fiscal_year, kind, name"""


def balance_by_quarter_select(year: int, quarter: int) -> str:
    m = 3 * quarter
    return f"""
SELECT entity_id, fiscal_year,
       max(amount) FILTER (WHERE name = 'General Fund' AND fiscal_month = {m}) AS general_fund,
       max(amount) FILTER (WHERE name = 'Grants Fund' AND fiscal_month = {m}) AS grants_fund,
       max(amount) FILTER (WHERE name = 'Total Capital Funds' AND fiscal_month = {m})
         AS total_capital_funds,
       max(amount) FILTER (WHERE name = 'Consolidated Cash' AND fiscal_month = {m})
         AS consolidated_cash
FROM ledger
WHERE kind = 'Fund Balance' AND quarter = {quarter} AND fiscal_year <= {year}
GROUP BY entity_id, fiscal_year"""


def balances_excluding_tran_select(year: int, quarter: int) -> str:
    return f"""
WITH hb AS ({balance_by_quarter_select(year, quarter)}),
s AS (SELECT entity_id, fiscal_year, sum(coalesce(amount, 0)) AS held
      FROM ledger
      WHERE kind = 'Balance Sheet' AND name = 'TRAN' AND quarter = {quarter}
        AND fiscal_year <= {year} AND fiscal_month <= {3 * quarter}
      GROUP BY entity_id, fiscal_year)
SELECT hb.*, hb.general_fund - coalesce(s.held, 0) AS general_fund_no_tran,
       hb.consolidated_cash - coalesce(s.held, 0) AS consolidated_cash_no_tran
FROM hb LEFT JOIN s USING (entity_id, fiscal_year)"""


def projection_accuracy_select(year: int, quarter: int, kind: str) -> str:
    stock = kind in ("Fund Balance", "Balance Sheet")
    value = ("max(amount) FILTER (WHERE fiscal_month = 12)" if stock
             else "coalesce(sum(amount), 0)")
    years = f"fiscal_year < {year}" + (f" OR fiscal_year = {year}" if quarter == 4 else "")
    return f"""
WITH v AS (SELECT entity_id, fiscal_year, quarter, name, {value} AS v
           FROM ledger WHERE kind = '{kind}' AND ({years}) AND quarter IN ({quarter}, 4)
           GROUP BY entity_id, fiscal_year, quarter, name)
SELECT p.entity_id, p.fiscal_year, p.name, p.v AS projected, a.v AS actual, a.v - p.v AS error
FROM v p JOIN v a ON a.entity_id = p.entity_id AND a.fiscal_year = p.fiscal_year
                 AND a.name = p.name AND a.quarter = 4
WHERE p.quarter = {quarter}"""


def actual_vs_projected_select(year: int, quarter: int) -> str:
    final_allowed = f"p.fiscal_year < {year}" + (" OR TRUE" if quarter == 4 else "")
    return f"""
WITH t AS (SELECT entity_id, kind, name, fiscal_year, quarter, coalesce(sum(amount), 0) AS t
           FROM ledger WHERE kind IN ('Revenue', 'Spending')
           GROUP BY entity_id, kind, name, fiscal_year, quarter)
SELECT p.entity_id, p.fiscal_year, p.kind, p.name, p.t - b.t AS projected_change,
       CASE WHEN f.entity_id IS NOT NULL AND ({final_allowed}) THEN f.t - b.t END AS actual_change
FROM t p
JOIN t b ON b.entity_id = p.entity_id AND b.kind = p.kind AND b.name = p.name
        AND b.fiscal_year = p.fiscal_year - 1 AND b.quarter = 4
LEFT JOIN t f ON f.entity_id = p.entity_id AND f.kind = p.kind AND f.name = p.name
             AND f.fiscal_year = p.fiscal_year AND f.quarter = 4
WHERE p.quarter = {quarter} AND p.fiscal_year <= {year}"""


COMPARE_TO_LAST_QUARTER_SQL = with_ledger(compare_select(2026, 2, 2026, 1))
COMPARE_TO_LAST_YEAR_SQL = with_ledger(compare_select(2026, 2, 2025, 4))
ANNUAL_GENERAL_FUND_TOTALS_SQL = with_ledger(annual_totals_select(2026, 2))
HISTORICAL_BALANCE_BY_QUARTER_SQL = with_ledger(balance_by_quarter_select(2026, 2))
BALANCES_EXCLUDING_TRAN_SQL = with_ledger(
    f", b AS ({balances_excluding_tran_select(2026, 2)}) SELECT * FROM b")
ANNUAL_PROJECTION_ACCURACY_SQL = with_ledger(
    f", a AS ({projection_accuracy_select(2026, 2, 'Fund Balance')}) SELECT * FROM a")
ACTUAL_VS_PROJECTED_CHANGES_SQL = with_ledger(
    f", c AS ({actual_vs_projected_select(2026, 2)}) SELECT * FROM c")
