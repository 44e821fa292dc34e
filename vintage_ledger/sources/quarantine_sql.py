"""The quarantine report stated in portable SQL (DuckDB dialect), for tests."""

from ..model import STATEMENT_LINES


def _statement(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, filing_id, month, reason, copies FROM (
  WITH r AS (SELECT *, count(*) AS n FROM {table} GROUP BY ALL),
  m AS (SELECT r.*,
               r.filing_id IN (SELECT filing_id FROM filings) AS known,
               EXISTS (SELECT 1 FROM filings f WHERE f.filing_id = r.filing_id
                         AND f.entity_id = r.entity_id AND f.fiscal_year = r.fiscal_year
                         AND f.quarter = r.quarter) AS matches
        FROM r),
  g AS (SELECT filing_id, month, count(*) AS distinct_rows, max(n) AS max_copies,
               sum(n) AS rows, sum(n) FILTER (WHERE NOT known) AS orphan_rows,
               sum(n) FILTER (WHERE known AND NOT matches) AS mismatch_rows
        FROM m GROUP BY filing_id, month)
  SELECT filing_id, month, 'duplicate' AS reason, max_copies AS copies FROM g WHERE max_copies > 1
  UNION ALL SELECT filing_id, month, 'conflict', distinct_rows FROM g WHERE distinct_rows > 1
  UNION ALL SELECT filing_id, month, 'orphan', orphan_rows FROM g WHERE orphan_rows > 0
  UNION ALL SELECT filing_id, month, 'mismatch', mismatch_rows FROM g WHERE mismatch_rows > 0
  UNION ALL SELECT filing_id, month, 'bad_month', rows FROM g WHERE month NOT BETWEEN 1 AND 12)"""


FILING_QUARANTINE_SQL = f"""
WITH fr AS (SELECT *, count(*) AS n FROM filings GROUP BY ALL),
fg AS (SELECT filing_id, count(*) AS distinct_rows, max(n) AS max_copies FROM fr GROUP BY filing_id)
SELECT 'filings' AS table_name, filing_id, CAST(NULL AS INTEGER) AS month, 'duplicate' AS reason,
       max_copies AS copies FROM fg WHERE max_copies > 1
UNION ALL
SELECT 'filings', filing_id, NULL, 'conflict', distinct_rows FROM fg WHERE distinct_rows > 1
{''.join(' UNION ALL ' + _statement(t) for t in STATEMENT_LINES)}"""
