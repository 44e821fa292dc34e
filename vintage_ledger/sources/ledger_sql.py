"""The ledger in portable SQL, used by the tests as an independent statement of it.

``LEDGER_SQL`` is one SELECT over views named after the source tables
(filings, receipts, disbursements, balance_sheet, fund_balances,
line_catalog) in DuckDB's dialect.  Other modules embed it as a common table
expression named ``ledger``.
"""

from ..model import STATEMENT_LINES


def _unpivot(table: str) -> str:
    cols = ", ".join(STATEMENT_LINES[table])
    return (f"SELECT filing_id, month, line_code, amount FROM (SELECT DISTINCT * FROM {table}) "
            f"UNPIVOT INCLUDE NULLS (amount FOR line_code IN ({cols}))")


CHOSEN_FILINGS_SQL = """
SELECT filing_id, entity_id, fiscal_year, quarter, submitted_at FROM (
  SELECT DISTINCT filing_id, entity_id, fiscal_year, quarter, submitted_at FROM filings)
QUALIFY row_number() OVER (PARTITION BY entity_id, fiscal_year, quarter
                           ORDER BY submitted_at DESC, filing_id DESC) = 1
"""

LEDGER_SQL = f"""
SELECT c.entity_id, c.fiscal_year, c.quarter, cat.kind, cat.name,
       CAST((s.month + 5) % 12 + 1 AS INTEGER) AS fiscal_month,
       CASE WHEN isnan(s.amount) THEN NULL ELSE s.amount END AS amount
FROM ({' UNION ALL '.join(_unpivot(t) for t in STATEMENT_LINES)}) s
JOIN ({CHOSEN_FILINGS_SQL}) c USING (filing_id)
JOIN line_catalog cat USING (line_code)
WHERE s.month BETWEEN 1 AND 12
"""


def with_ledger(select: str) -> str:
    """A statement that can refer to the ledger as ``ledger``."""
    return f"WITH ledger AS ({LEDGER_SQL}) {select}"


def ledger_sql_for(filings_view: str) -> str:
    """``LEDGER_SQL`` over another filings relation (for the ledger as known at a moment)."""
    return LEDGER_SQL.replace("FROM filings)", f"FROM {filings_view})")


STATEMENT_INGEST_SQL = LEDGER_SQL
REVENUE_SCAN_SQL = with_ledger("SELECT * FROM ledger WHERE kind = 'Revenue'")
SPENDING_SCAN_SQL = with_ledger("SELECT * FROM ledger WHERE kind = 'Spending'")
BALANCE_SHEET_SCAN_SQL = with_ledger("SELECT * FROM ledger WHERE kind = 'Balance Sheet'")
FUND_BALANCE_SCAN_SQL = with_ledger("SELECT * FROM ledger WHERE kind = 'Fund Balance'")
REPORT_VINTAGE_SQL = with_ledger(
    "SELECT *, fiscal_month <= 6 AS is_actual FROM ledger WHERE fiscal_year = 2026 AND quarter = 2")

VINTAGE_FILING_CHOICE_SQL = """
WITH f AS (SELECT DISTINCT filing_id, entity_id, fiscal_year, quarter, submitted_at FROM filings)
SELECT entity_id, fiscal_year, quarter,
       arg_max(filing_id, (submitted_at, filing_id)) AS chosen_filing_id,
       count(DISTINCT filing_id) AS filing_count,
       min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS chosen_submitted_at
FROM f GROUP BY entity_id, fiscal_year, quarter"""

_KNOWN_AT = "TIMESTAMP '2025-01-01 00:00:00'"
_OLD_FILINGS = f"(SELECT * FROM filings WHERE submitted_at <= {_KNOWN_AT})"

LEDGER_AS_KNOWN_AT_SQL = ledger_sql_for(_OLD_FILINGS)

LEDGER_CHANGES_SINCE_SQL = f"""
WITH o AS ({ledger_sql_for(_OLD_FILINGS)}), n AS ({LEDGER_SQL})
SELECT coalesce(n.entity_id, o.entity_id) AS entity_id,
       coalesce(n.fiscal_year, o.fiscal_year) AS fiscal_year,
       coalesce(n.quarter, o.quarter) AS quarter, coalesce(n.kind, o.kind) AS kind,
       coalesce(n.name, o.name) AS name, coalesce(n.fiscal_month, o.fiscal_month) AS fiscal_month,
       CASE WHEN o.entity_id IS NULL THEN 'added' WHEN n.entity_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.amount AS old_amount, n.amount AS new_amount
FROM o FULL OUTER JOIN n
  ON o.entity_id = n.entity_id AND o.fiscal_year = n.fiscal_year AND o.quarter = n.quarter
 AND o.kind = n.kind AND o.name = n.name AND o.fiscal_month = n.fiscal_month
WHERE o.entity_id IS NULL OR n.entity_id IS NULL OR o.amount IS DISTINCT FROM n.amount"""
