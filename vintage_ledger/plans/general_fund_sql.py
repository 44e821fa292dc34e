"""The General Fund reports stated in portable SQL (DuckDB dialect), for tests.

Defaults: as-of FY2026 Q2, and FY2026 Q4 for the accrual report.
"""

from ..operators.vintages_sql import (MONTH_NAMES_SQL, actual_vs_projected_select,
                                      annual_totals_select, compare_select)
from ..sources.ledger_sql import with_ledger

_MONTH_COLS = ("jul", "aug", "sep", "oct", "nov", "dec", "jan", "feb", "mar", "apr", "may", "jun")

HISTORICAL_MONTHLY_CASH_FLOWS_SQL = with_ledger("""
, r AS (SELECT * FROM ledger WHERE quarter = 4 AND name = 'Total Cash Receipts'),
e AS (SELECT * FROM ledger WHERE quarter = 4 AND name = 'Total Disbursements'),
j AS (SELECT r.entity_id, r.fiscal_year, r.fiscal_month, r.amount AS revenue,
             e.amount AS expenditures,
             last_day(make_date(CASE WHEN r.fiscal_month <= 6 THEN r.fiscal_year - 1
                                     ELSE r.fiscal_year END,
                                (r.fiscal_month + 5) % 12 + 1, 1)) AS month_end
      FROM r JOIN e USING (entity_id, fiscal_year, fiscal_month))
SELECT entity_id, month_end, strftime(month_end, '%m/%y') AS month_label, fiscal_year,
       revenue, expenditures FROM j""")

ANNUAL_TRAN_SQL = with_ledger("""
SELECT entity_id, fiscal_year,
       CASE WHEN count(amount) = count(*)
            THEN CAST(floor(round(sum(abs(amount)), 6) / 2) AS BIGINT) END AS borrowed
FROM ledger WHERE quarter = 4 AND name = 'TRAN'
GROUP BY entity_id, fiscal_year""")


def annual_cash_flows_select(year: int, quarter: int) -> str:
    return f"""
WITH t AS ({annual_totals_select(year, quarter)}),
w AS (SELECT entity_id, fiscal_year,
             max(total) FILTER (WHERE name = 'Total Cash Receipts') AS revenue,
             max(total) FILTER (WHERE name = 'Total Disbursements') AS expenditures
      FROM t WHERE name IN ('Total Cash Receipts', 'Total Disbursements')
      GROUP BY entity_id, fiscal_year)
SELECT entity_id, fiscal_year, revenue, expenditures, revenue - expenditures AS net,
       CASE WHEN revenue > expenditures THEN 'increase'
            WHEN revenue < expenditures THEN 'decrease'
            WHEN revenue = expenditures THEN 'flat' END AS direction
FROM w"""


def monthly_actuals_select(year: int, quarter: int) -> str:
    return f"""
WITH c AS ({compare_select(year, quarter, year - 1, 4)})
SELECT entity_id, kind, name, fiscal_month, {MONTH_NAMES_SQL}[fiscal_month] AS month_name,
       current_amount, prior_amount
FROM c WHERE name IN ('Total Cash Receipts', 'Total Disbursements')
  AND fiscal_month BETWEEN {3 * quarter - 2} AND {3 * quarter}"""


def quarter_totals_select(year: int, quarter: int) -> str:
    return f"""
WITH m AS ({monthly_actuals_select(year, quarter)}),
g AS (SELECT entity_id, kind, coalesce(sum(current_amount), 0) AS current_total,
             coalesce(sum(prior_amount), 0) AS prior_total
      FROM m GROUP BY entity_id, kind)
SELECT entity_id, kind, current_total, prior_total, current_total - prior_total AS change,
       CASE WHEN prior_total <> 0 THEN (current_total - prior_total) / prior_total * 100 END
         AS growth_pct,
       CASE WHEN current_total - prior_total >= 0 THEN 'more' ELSE 'less' END AS direction
FROM g"""


def projection_history_select(year: int, quarter: int, name: str) -> str:
    return f"""
WITH c AS ({actual_vs_projected_select(year, quarter)})
SELECT entity_id, fiscal_year, projected_change, actual_change FROM c WHERE name = '{name}'"""


def annual_changes_select(year: int, quarter: int, kind: str) -> str:
    return f"""
WITH t AS (SELECT * FROM ({annual_totals_select(year, quarter)}) WHERE kind = '{kind}'),
c AS (SELECT a.entity_id, a.name, a.fiscal_year, a.total - b.total AS change
      FROM t a LEFT JOIN t b ON b.entity_id = a.entity_id AND b.name = a.name
                            AND b.fiscal_year = a.fiscal_year - 1),
keep AS (SELECT entity_id, fiscal_year FROM c GROUP BY entity_id, fiscal_year
         HAVING count(change) > 0),
ty AS (SELECT entity_id, name, max(total) FILTER (WHERE fiscal_year = {year}) AS ty
       FROM t GROUP BY entity_id, name)
SELECT c.entity_id, c.name, c.fiscal_year, c.change,
       CAST(dense_rank() OVER (PARTITION BY c.entity_id ORDER BY ty.ty ASC NULLS LAST, c.name)
            AS INTEGER) AS sort_order
FROM c JOIN keep USING (entity_id, fiscal_year) JOIN ty USING (entity_id, name)"""


def _month_changes() -> str:
    return ",\n".join(f"max(change) FILTER (WHERE fiscal_month = {i}) AS change_{m}"
                      for i, m in enumerate(_MONTH_COLS, start=1))


def changes_matrix_select(year: int, quarter: int, kind: str) -> str:
    py, pq = (year - 1, 4) if quarter == 1 else (year, quarter - 1)
    return f"""
WITH c AS ({compare_select(year, quarter, py, pq)})
SELECT entity_id, name, {_month_changes()},
       coalesce(sum(change), 0) AS change_annual,
       CAST(row_number() OVER (PARTITION BY entity_id
                               ORDER BY coalesce(sum(current_amount), 0), name) AS INTEGER)
         AS sort_order
FROM c WHERE kind = '{kind}' GROUP BY entity_id, name"""


def balance_matrix_select(year: int, quarter: int) -> str:
    py, pq = (year - 1, 4) if quarter == 1 else (year, quarter - 1)
    return f"""
WITH c AS ({compare_select(year, quarter, py, pq)})
SELECT entity_id, name, {_month_changes()},
       CASE name WHEN 'Total Capital Funds' THEN 1 WHEN 'Grants Fund' THEN 2
                 WHEN 'General Fund' THEN 3 WHEN 'Consolidated Cash' THEN 4 END AS sort_order
FROM c WHERE kind = 'Fund Balance'
  AND name IN ('Total Capital Funds', 'Grants Fund', 'General Fund', 'Consolidated Cash')
GROUP BY entity_id, name
HAVING count(current_amount) + count(prior_amount) > 0"""


def _wrap(select: str) -> str:
    return with_ledger(f", q AS ({select}) SELECT * FROM q")


HISTORICAL_ANNUAL_CASH_FLOWS_SQL = _wrap(annual_cash_flows_select(2026, 2))
MONTHLY_ACTUALS_THIS_QUARTER_SQL = _wrap(monthly_actuals_select(2026, 2))
QUARTER_TOTALS_VS_LAST_YEAR_SQL = _wrap(quarter_totals_select(2026, 2))
HISTORICAL_ACCURACY_OF_REVENUE_PROJECTION_SQL = _wrap(
    projection_history_select(2026, 2, "Total Cash Receipts"))
HISTORICAL_ACCURACY_OF_SPENDING_PROJECTION_SQL = _wrap(
    projection_history_select(2026, 2, "Total Disbursements"))
ANNUAL_CHANGES_IN_REVENUE_SQL = _wrap(annual_changes_select(2026, 2, "Revenue"))
ANNUAL_CHANGES_IN_SPENDING_SQL = _wrap(annual_changes_select(2026, 2, "Spending"))
REVENUE_CHANGES_SINCE_LAST_QUARTER_SQL = _wrap(changes_matrix_select(2026, 2, "Revenue"))
SPENDING_CHANGES_SINCE_LAST_QUARTER_SQL = _wrap(changes_matrix_select(2026, 2, "Spending"))
BALANCE_CHANGES_SINCE_LAST_QUARTER_SQL = _wrap(balance_matrix_select(2026, 2))
