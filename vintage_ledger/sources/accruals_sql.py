"""The accrual balance load stated in portable SQL (DuckDB dialect), for tests."""

ACCRUAL_LOAD_SELECT = """
SELECT entity_id, fiscal_year, accrual_balance, audited_at, restated FROM (
  SELECT *,
         min(audited_at) OVER w < max(audited_at) OVER w AS restated,
         row_number() OVER (PARTITION BY entity_id, fiscal_year
                            ORDER BY audited_at DESC, accrual_balance DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM accrual_balances)
  WINDOW w AS (PARTITION BY entity_id, fiscal_year))
WHERE rn = 1"""

ACCRUAL_BALANCE_LOAD_SQL = ACCRUAL_LOAD_SELECT
