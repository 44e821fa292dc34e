"""The cross-vintage analyses stated in portable SQL (DuckDB dialect), for tests.

Defaults: as-of FY2026 Q2.  The approximate revision quantiles have no exact
statement and are checked against exact quantiles with a rank tolerance.
"""

from ..operators.vintages_sql import (annual_totals_select, balance_by_quarter_select,
                                      compare_select)
from ..sources.ledger_sql import with_ledger
from .general_fund_sql import changes_matrix_select, quarter_totals_select
from .fund_balances_sql import quarter_revision_select


def _wrap(select: str) -> str:
    return with_ledger(f", q AS ({select}) SELECT * FROM q")


TOTAL_LINE_RECONCILIATION_SQL = with_ledger("""
, g AS (SELECT entity_id, fiscal_year, quarter, kind, fiscal_month,
               max(amount) FILTER (WHERE name IN ('Total Cash Receipts', 'Total Disbursements'))
                 AS total,
               coalesce(sum(amount) FILTER (WHERE name NOT IN ('Total Cash Receipts',
                                                                'Total Disbursements')), 0)
                 AS line_sum
        FROM ledger WHERE kind IN ('Revenue', 'Spending')
        GROUP BY entity_id, fiscal_year, quarter, kind, fiscal_month)
SELECT *, total - line_sum AS difference FROM g
WHERE total - line_sum IS NULL OR abs(round(total - line_sum, 9)) > 0.0005""")

YEAR_TO_DATE_CASH_SQL = _wrap(f"""
WITH c AS ({compare_select(2026, 2, 2025, 4)})
SELECT entity_id, name, fiscal_month,
       coalesce(sum(current_amount) OVER w, 0) AS ytd_current,
       coalesce(sum(prior_amount) OVER w, 0) AS ytd_prior,
       coalesce(sum(current_amount) OVER w, 0) - coalesce(sum(prior_amount) OVER w, 0)
         AS ytd_change,
       fiscal_month <= 6 AS is_actual
FROM c WHERE name IN ('Total Cash Receipts', 'Total Disbursements')
WINDOW w AS (PARTITION BY entity_id, name ORDER BY fiscal_month
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

MONTHLY_SEASONALITY_PROFILE_SQL = with_ledger("""
, y AS (SELECT entity_id, name, fiscal_year, sum(amount) AS s, count(amount) AS n
        FROM ledger WHERE quarter = 4 AND name IN ('Total Cash Receipts', 'Total Disbursements')
        GROUP BY ALL)
SELECT l.entity_id, l.name, l.fiscal_month, count(*) AS years_used, avg(l.amount / y.s) AS avg_share
FROM ledger l JOIN y USING (entity_id, name, fiscal_year)
WHERE l.quarter = 4 AND y.n = 12 AND y.s <> 0
GROUP BY l.entity_id, l.name, l.fiscal_month""")

REVISION_PATH_SQL = with_ledger("""
SELECT entity_id, fiscal_year, kind, name, fiscal_month,
       max(amount) FILTER (WHERE quarter = 1) AS q1_amount,
       max(amount) FILTER (WHERE quarter = 2) AS q2_amount,
       max(amount) FILTER (WHERE quarter = 3) AS q3_amount,
       max(amount) FILTER (WHERE quarter = 4) AS q4_amount,
       CAST((fiscal_month + 2) // 3 AS INTEGER) AS is_actual_since,
       max(amount) FILTER (WHERE quarter = 4)
         - coalesce(max(amount) FILTER (WHERE quarter = 1), max(amount) FILTER (WHERE quarter = 2),
                    max(amount) FILTER (WHERE quarter = 3)) AS final_minus_first
FROM ledger GROUP BY entity_id, fiscal_year, kind, name, fiscal_month""")

_TOTALS = """
, t AS (SELECT entity_id, fiscal_year, kind, name, quarter, coalesce(sum(amount), 0) AS t
        FROM ledger WHERE kind IN ('Revenue', 'Spending') GROUP BY ALL)"""

REVISION_TELESCOPING_SQL = with_ledger(_TOTALS + """
SELECT a.entity_id, a.fiscal_year, a.kind, a.name, a.t AS q1_total, b.t AS q2_total,
       c.t AS q3_total, d.t AS q4_total, d.t - a.t AS total_revision
FROM t a JOIN t b USING (entity_id, fiscal_year, kind, name)
JOIN t c USING (entity_id, fiscal_year, kind, name)
JOIN t d USING (entity_id, fiscal_year, kind, name)
WHERE a.quarter = 1 AND b.quarter = 2 AND c.quarter = 3 AND d.quarter = 4""")

QUARTER_REVISIONS_ALL_VINTAGES_SQL = with_ledger("""
, v AS (SELECT DISTINCT fiscal_year AS y, quarter AS q,
               CASE WHEN quarter = 1 THEN fiscal_year - 1 ELSE fiscal_year END AS py,
               CASE WHEN quarter = 1 THEN 4 ELSE quarter - 1 END AS pq FROM filings),
c AS (SELECT v.y, v.q, l.* FROM v JOIN ledger l ON l.fiscal_year = v.y AND l.quarter = v.q),
p AS (SELECT v.y, v.q, l.* FROM v JOIN ledger l ON l.fiscal_year = v.py AND l.quarter = v.pq)
SELECT coalesce(c.y, p.y) AS fiscal_year, coalesce(c.q, p.q) AS quarter,
       coalesce(c.entity_id, p.entity_id) AS entity_id, coalesce(c.kind, p.kind) AS kind,
       coalesce(c.name, p.name) AS name, coalesce(c.fiscal_month, p.fiscal_month) AS fiscal_month,
       c.amount AS current_amount, p.amount AS prior_amount, c.amount - p.amount AS change
FROM c FULL OUTER JOIN p ON c.y = p.y AND c.q = p.q AND c.entity_id = p.entity_id
 AND c.kind = p.kind AND c.name = p.name AND c.fiscal_month = p.fiscal_month""")

PROJECTION_ERROR_BY_HORIZON_SQL = with_ledger("""
, v AS (SELECT entity_id, name, fiscal_year, quarter,
               CASE WHEN name = 'General Fund' THEN max(amount) FILTER (WHERE fiscal_month = 12)
                    ELSE coalesce(sum(amount), 0) END AS v
        FROM ledger
        WHERE (kind IN ('Revenue', 'Spending') AND name IN ('Total Cash Receipts', 'Total Disbursements'))
           OR (kind = 'Fund Balance' AND name = 'General Fund')
        GROUP BY entity_id, name, fiscal_year, quarter),
e AS (SELECT h.entity_id, h.name, h.quarter AS horizon_quarter, f.v - h.v AS err, f.v AS fv
      FROM v h JOIN v f ON f.entity_id = h.entity_id AND f.name = h.name
                       AND f.fiscal_year = h.fiscal_year AND f.quarter = 4
      WHERE h.quarter IN (1, 2, 3) AND f.v IS NOT NULL AND h.v IS NOT NULL)
SELECT entity_id, name, horizon_quarter, count(*) AS years, avg(err) AS mean_error,
       avg(abs(err) / abs(fv) * 100) FILTER (WHERE fv <> 0) AS mean_abs_pct_error
FROM e GROUP BY entity_id, name, horizon_quarter""")

LARGEST_REVISIONS_SQL = _wrap(f"""
WITH c AS (SELECT entity_id, 'Revenue' AS kind, name, change_annual
           FROM ({changes_matrix_select(2026, 2, 'Revenue')}) WHERE name = 'Total Cash Receipts'
           UNION ALL
           SELECT entity_id, 'Spending', name, change_annual
           FROM ({changes_matrix_select(2026, 2, 'Spending')}) WHERE name = 'Total Disbursements')
SELECT CAST(row_number() OVER (ORDER BY abs(change_annual) DESC, entity_id, name) AS INTEGER)
         AS revision_rank, entity_id, kind, name, change_annual
FROM c ORDER BY revision_rank LIMIT 100""")

_TYPES = r"""(SELECT entity_id, lower(regexp_replace(regexp_replace(entity_type, '^\s+|\s+$', '', 'g'),
                                                   '\s+', ' ', 'g')) AS entity_type, region_code
             FROM entities)"""

PEER_GROWTH_RANK_SQL = _wrap(f"""
WITH t AS ({annual_totals_select(2026, 2)}),
g AS (SELECT a.entity_id, (a.total - b.total) / b.total * 100 AS growth_pct
      FROM t a JOIN t b ON b.entity_id = a.entity_id AND b.name = a.name
                       AND b.fiscal_year = 2025
      WHERE a.name = 'Total Cash Receipts' AND a.fiscal_year = 2026 AND b.total <> 0)
SELECT g.entity_id, e.entity_type, g.growth_pct,
       count(*) OVER (PARTITION BY e.entity_type) AS peer_count,
       CAST(rank() OVER (PARTITION BY e.entity_type ORDER BY g.growth_pct DESC) AS INTEGER)
         AS growth_rank,
       percent_rank() OVER (PARTITION BY e.entity_type ORDER BY g.growth_pct) AS pct_rank
FROM g JOIN {_TYPES} e USING (entity_id)""")

GROUP_CASH_ROLLUP_SQL = _wrap(f"""
WITH t AS ({annual_totals_select(2026, 2)}),
hb AS ({balance_by_quarter_select(2026, 2)}),
present AS (SELECT DISTINCT entity_id FROM filings WHERE fiscal_year = 2026 AND quarter = 2),
pe AS (SELECT p.entity_id, e.entity_type, e.region_code,
              (SELECT max(total) FROM t WHERE t.entity_id = p.entity_id AND t.fiscal_year = 2026
                 AND t.name = 'Total Cash Receipts') AS revenue,
              (SELECT max(total) FROM t WHERE t.entity_id = p.entity_id AND t.fiscal_year = 2026
                 AND t.name = 'Total Disbursements') AS expenditures,
              (SELECT max(general_fund) FROM hb WHERE hb.entity_id = p.entity_id
                 AND hb.fiscal_year = 2026) AS general_fund
       FROM present p JOIN {_TYPES} e USING (entity_id))
SELECT entity_type, region_code,
       grouping(entity_type) = 0 AND grouping(region_code) = 1 AS is_subtotal,
       grouping(entity_type) = 1 AS is_total, count(*) AS entity_count,
       sum(revenue) AS revenue, sum(expenditures) AS expenditures, sum(general_fund) AS general_fund
FROM pe GROUP BY ROLLUP (entity_type, region_code)""")

TRAN_UNREPAID_SQL = with_ledger("""
, g AS (SELECT entity_id, fiscal_year,
               coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS borrowed,
               -coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS repaid
        FROM ledger WHERE quarter = 4 AND kind = 'Balance Sheet' AND name = 'TRAN' GROUP BY ALL)
SELECT *, borrowed - repaid AS outstanding FROM g WHERE round(borrowed - repaid, 6) <> 0""")

CASH_LOW_POINT_SQL = with_ledger("""
, m AS (SELECT entity_id, fiscal_month,
               max(amount) FILTER (WHERE name = 'General Fund') AS gf,
               count(*) FILTER (WHERE name = 'General Fund') AS gf_rows,
               coalesce(sum(amount) FILTER (WHERE name = 'TRAN'), 0) AS tran
        FROM ledger WHERE fiscal_year = 2026 AND quarter = 2
          AND ((kind = 'Fund Balance' AND name = 'General Fund')
               OR (kind = 'Balance Sheet' AND name = 'TRAN'))
        GROUP BY entity_id, fiscal_month),
c AS (SELECT *, gf - sum(tran) OVER (PARTITION BY entity_id ORDER BY fiscal_month
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nt
      FROM m),
k AS (SELECT * FROM c WHERE gf IS NOT NULL)
SELECT entity_id, arg_min(gf, (gf, fiscal_month)) AS low_balance,
       arg_min(fiscal_month, (gf, fiscal_month)) AS low_month,
       arg_min(nt, (nt, fiscal_month)) AS low_balance_no_tran,
       arg_min(fiscal_month, (nt, fiscal_month)) AS low_month_no_tran,
       count(*) FILTER (WHERE nt < 0) AS months_negative_no_tran
FROM k GROUP BY entity_id""")

FILING_TIMELINESS_SQL = """
WITH f AS (SELECT DISTINCT filing_id, entity_id, fiscal_year, quarter, submitted_at FROM filings),
q AS (SELECT *, last_day(make_date(CASE WHEN quarter <= 2 THEN fiscal_year - 1 ELSE fiscal_year END,
                                   (3 * quarter + 5) % 12 + 1, 1)) AS quarter_end FROM f)
SELECT filing_id, entity_id, fiscal_year, quarter, quarter_end,
       CAST(date_diff('day', quarter_end, CAST(submitted_at AS DATE)) AS INTEGER) AS days_late,
       row_number() OVER (PARTITION BY entity_id, fiscal_year, quarter
                          ORDER BY submitted_at DESC, filing_id DESC) = 1 AS is_chosen,
       CAST(row_number() OVER (PARTITION BY entity_id, fiscal_year, quarter
                               ORDER BY submitted_at, filing_id) AS INTEGER) AS filing_rank
FROM q"""

VINTAGE_COMPLETENESS_SQL = """
WITH latest AS (SELECT max((fiscal_year, quarter)) AS m FROM filings),
v AS (SELECT DISTINCT entity_id, fiscal_year, quarter FROM filings),
span AS (SELECT entity_id, min(fiscal_year) AS lo, max(fiscal_year) AS hi FROM v GROUP BY entity_id),
years AS (SELECT entity_id, unnest(range(lo, hi + 1)) AS fiscal_year FROM span),
exp AS (SELECT y.entity_id, y.fiscal_year, q.quarter FROM years y,
        (SELECT unnest([1, 2, 3, 4]) AS quarter) q, latest
        WHERE (y.fiscal_year, q.quarter) <= latest.m),
chosen AS (SELECT filing_id, entity_id, fiscal_year FROM (
             SELECT DISTINCT filing_id, entity_id, fiscal_year, quarter, submitted_at FROM filings)
           QUALIFY row_number() OVER (PARTITION BY entity_id, fiscal_year, quarter
                                      ORDER BY submitted_at DESC, filing_id DESC) = 1),
cells AS (SELECT DISTINCT 'r' AS t, filing_id, month FROM receipts WHERE month BETWEEN 1 AND 12
          UNION ALL SELECT DISTINCT 'd', filing_id, month FROM disbursements WHERE month BETWEEN 1 AND 12
          UNION ALL SELECT DISTINCT 'b', filing_id, month FROM balance_sheet WHERE month BETWEEN 1 AND 12
          UNION ALL SELECT DISTINCT 'f', filing_id, month FROM fund_balances WHERE month BETWEEN 1 AND 12),
mm AS (SELECT c.entity_id, c.fiscal_year,
              sum(48 - coalesce((SELECT count(*) FROM cells WHERE cells.filing_id = c.filing_id), 0))
                AS missing_months
       FROM chosen c GROUP BY ALL)
SELECT y.entity_id, y.fiscal_year,
       CAST((SELECT count(*) FROM exp e JOIN v USING (entity_id, fiscal_year, quarter)
             WHERE e.entity_id = y.entity_id AND e.fiscal_year = y.fiscal_year) AS INTEGER)
         AS quarters_filed,
       coalesce((SELECT list(e.quarter ORDER BY e.quarter) FROM exp e
                 WHERE e.entity_id = y.entity_id AND e.fiscal_year = y.fiscal_year
                   AND NOT EXISTS (SELECT 1 FROM v WHERE v.entity_id = e.entity_id
                                   AND v.fiscal_year = e.fiscal_year AND v.quarter = e.quarter)),
                []) AS missing_quarters,
       coalesce(mm.missing_months, 0) AS missing_months
FROM years y LEFT JOIN mm USING (entity_id, fiscal_year)"""

ENTITY_QUARTER_SCORECARD_SQL = _wrap(f"""
WITH qt AS ({quarter_totals_select(2026, 2)}),
hb AS ({balance_by_quarter_select(2026, 2)}),
eoq AS ({quarter_revision_select(2026, 2, 6)}),
eoy AS ({quarter_revision_select(2026, 2, 12)}),
tr AS (SELECT entity_id, fiscal_year,
              CASE WHEN count(amount) = count(*)
                   THEN CAST(floor(round(sum(abs(amount)), 6) / 2) AS BIGINT) END AS borrowed
       FROM ledger WHERE quarter = 4 AND name = 'TRAN' GROUP BY ALL),
present AS (SELECT DISTINCT entity_id FROM filings WHERE fiscal_year = 2026 AND quarter = 2)
SELECT p.entity_id,
  (SELECT max(growth_pct) FROM qt WHERE qt.entity_id = p.entity_id AND kind = 'Revenue')
    AS revenue_growth_pct,
  (SELECT max(growth_pct) FROM qt WHERE qt.entity_id = p.entity_id AND kind = 'Spending')
    AS spending_growth_pct,
  (SELECT max(general_fund) FROM hb WHERE hb.entity_id = p.entity_id AND hb.fiscal_year = 2026)
    AS general_fund_eoq,
  (SELECT max(change) FROM eoq WHERE eoq.entity_id = p.entity_id AND name = 'General Fund')
    AS gf_vs_last_projection,
  (SELECT max(change) FROM eoy WHERE eoy.entity_id = p.entity_id AND name = 'General Fund')
    AS gf_eoy_revision,
  (SELECT max(borrowed) FROM tr WHERE tr.entity_id = p.entity_id AND tr.fiscal_year = 2025)
    AS tran_borrowed_last_year
FROM present p""")
