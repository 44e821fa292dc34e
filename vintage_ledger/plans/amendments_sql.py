"""The amendment deltas stated in portable SQL (DuckDB dialect), for tests."""

from ..model import STATEMENT_LINES


def _clean(cols) -> str:
    return ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in cols)


def _cells(table: str) -> str:
    cols = STATEMENT_LINES[table]
    diff = " + ".join(f"CASE WHEN c.{x} IS DISTINCT FROM q.{x} THEN 1 ELSE 0 END" for x in cols)
    return f"""
{table}_rows AS (SELECT DISTINCT filing_id, month, {_clean(cols)} FROM {table}),
{table}_cur AS (SELECT p.filing_id AS pair, r.* EXCLUDE (filing_id)
                FROM p JOIN {table}_rows r ON r.filing_id = p.filing_id),
{table}_pre AS (SELECT p.filing_id AS pair, r.* EXCLUDE (filing_id)
                FROM p JOIN {table}_rows r ON r.filing_id = p.prev),
{table}_cells AS (SELECT coalesce(c.pair, q.pair) AS filing_id, sum({diff}) AS n
                  FROM {table}_cur c FULL OUTER JOIN {table}_pre q
                    ON c.pair = q.pair AND c.month = q.month
                  GROUP BY 1)"""


AMENDMENT_DELTAS_SQL = f"""
WITH f AS (SELECT DISTINCT filing_id, entity_id, fiscal_year, quarter, submitted_at FROM filings),
p AS (SELECT * FROM (SELECT *, lag(filing_id) OVER (PARTITION BY entity_id, fiscal_year, quarter
                                                     ORDER BY submitted_at, filing_id) AS prev
                     FROM f) WHERE prev IS NOT NULL),
{','.join(_cells(t) for t in STATEMENT_LINES)},
rt AS (SELECT filing_id, sum(total_cash_receipts) AS s FROM receipts_rows GROUP BY 1),
dt AS (SELECT filing_id, sum(total_disbursements) AS s FROM disbursements_rows GROUP BY 1)
SELECT p.filing_id, p.entity_id, p.fiscal_year, p.quarter, p.prev AS previous_filing_id,
       coalesce((SELECT s FROM rt WHERE rt.filing_id = p.filing_id), 0)
         - coalesce((SELECT s FROM rt WHERE rt.filing_id = p.prev), 0) AS receipts_change,
       coalesce((SELECT s FROM dt WHERE dt.filing_id = p.filing_id), 0)
         - coalesce((SELECT s FROM dt WHERE dt.filing_id = p.prev), 0) AS disbursements_change,
       {' + '.join(f"coalesce((SELECT n FROM {t}_cells x WHERE x.filing_id = p.filing_id), 0)"
                   for t in STATEMENT_LINES)} AS cells_changed
FROM p"""
