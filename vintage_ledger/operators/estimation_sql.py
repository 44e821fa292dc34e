"""The cash-to-accrual estimators stated in portable SQL (DuckDB dialect), for tests."""

from ..sources.accruals_sql import ACCRUAL_LOAD_SELECT
from ..sources.ledger_sql import with_ledger


def band_select(year: int, k: float = 2.0) -> str:
    """Rows up to ``year`` with the band fitted on the years before it."""
    return f"""
WITH acc AS ({ACCRUAL_LOAD_SELECT}),
cash AS (SELECT entity_id, fiscal_year, amount AS cash_balance FROM ledger
         WHERE kind = 'Fund Balance' AND name = 'General Fund' AND quarter = 4
           AND fiscal_month = 12 AND fiscal_year <= {year}),
pairs AS (SELECT c.entity_id, c.fiscal_year, c.cash_balance,
                 CASE WHEN c.fiscal_year < {year} THEN a.accrual_balance END AS accrual_balance
          FROM cash c LEFT JOIN acc a USING (entity_id, fiscal_year)),
fit AS (SELECT entity_id,
               CAST(regr_count(accrual_balance, cash_balance) AS BIGINT) AS n,
               regr_slope(accrual_balance, cash_balance) AS b,
               regr_intercept(accrual_balance, cash_balance) AS a,
               regr_avgx(accrual_balance, cash_balance) AS m,
               regr_sxx(accrual_balance, cash_balance) AS sxx,
               regr_syy(accrual_balance, cash_balance) AS syy
        FROM pairs WHERE fiscal_year < {year} GROUP BY entity_id),
est AS (SELECT p.*, f.*,
               CASE WHEN f.n >= 2 AND f.sxx <> 0 THEN f.a + f.b * p.cash_balance END AS estimate,
               CASE WHEN f.n >= 3 AND f.sxx <> 0 THEN
                 {k} * sqrt(greatest(f.syy - f.b * f.b * f.sxx, 0) / (f.n - 2))
                 * sqrt(1 + 1.0 / f.n + (p.cash_balance - f.m) * (p.cash_balance - f.m) / f.sxx)
               END AS half
        FROM pairs p LEFT JOIN fit f USING (entity_id))
SELECT entity_id, fiscal_year, cash_balance, accrual_balance, estimate,
       estimate - half AS lower_bound, estimate + half AS upper_bound
FROM est"""


def revisions_select(year: int) -> str:
    return f"""
WITH band AS ({band_select(year)})
SELECT entity_id,
  min(fiscal_year) FILTER (WHERE cash_balance IS NOT NULL AND accrual_balance IS NOT NULL)
    AS first_year,
  max(fiscal_year) FILTER (WHERE cash_balance IS NOT NULL AND accrual_balance IS NOT NULL)
    AS last_year,
  max(cash_balance) FILTER (WHERE fiscal_year = {year}) AS cash_balance,
  max(lower_bound) FILTER (WHERE fiscal_year = {year}) AS lower_bound,
  max(upper_bound) FILTER (WHERE fiscal_year = {year}) AS upper_bound,
  max(cash_balance) FILTER (WHERE fiscal_year = {year - 1}) AS prior_cash_balance,
  max(accrual_balance) FILTER (WHERE fiscal_year = {year - 1}) AS prior_accrual_balance
FROM band GROUP BY entity_id
HAVING count(*) FILTER (WHERE fiscal_year = {year}) > 0"""


CASH_TO_ACCRUAL_BAND_SQL = with_ledger(f", r AS ({band_select(2026)}) SELECT * FROM r")
FUND_BALANCE_REVISIONS_SQL = with_ledger(f", r AS ({revisions_select(2026)}) SELECT * FROM r")


BACKTEST_SELECT = f"""
WITH acc AS ({ACCRUAL_LOAD_SELECT}),
cash AS (SELECT entity_id, fiscal_year, amount AS cash_balance FROM ledger
         WHERE kind = 'Fund Balance' AND name = 'General Fund' AND quarter = 4
           AND fiscal_month = 12),
pairs AS (SELECT c.*, a.accrual_balance FROM cash c LEFT JOIN acc a USING (entity_id, fiscal_year)),
fit AS (SELECT *,
          CAST(coalesce(regr_count(accrual_balance, cash_balance) OVER w, 0) AS BIGINT) AS n,
          regr_slope(accrual_balance, cash_balance) OVER w AS b,
          regr_intercept(accrual_balance, cash_balance) OVER w AS a,
          regr_avgx(accrual_balance, cash_balance) OVER w AS m,
          regr_sxx(accrual_balance, cash_balance) OVER w AS sxx,
          regr_syy(accrual_balance, cash_balance) OVER w AS syy
        FROM pairs
        WINDOW w AS (PARTITION BY entity_id ORDER BY fiscal_year
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
est AS (SELECT *,
          CASE WHEN n >= 2 AND sxx <> 0 THEN a + b * cash_balance END AS estimate,
          CASE WHEN n >= 3 AND sxx <> 0 THEN
            2.0 * sqrt(greatest(syy - b * b * sxx, 0) / (n - 2))
            * sqrt(1 + 1.0 / n + (cash_balance - m) * (cash_balance - m) / sxx) END AS half
        FROM fit)
SELECT entity_id, fiscal_year, cash_balance, estimate, estimate - half AS lower_bound,
       estimate + half AS upper_bound, accrual_balance AS audited_balance,
       CASE WHEN estimate - half IS NULL OR accrual_balance IS NULL THEN NULL
            ELSE accrual_balance BETWEEN estimate - half AND estimate + half END AS inside_band
FROM est"""

CASH_TO_ACCRUAL_BAND_ALL_YEARS_SQL = with_ledger(f", r AS ({BACKTEST_SELECT}) SELECT * FROM r")
