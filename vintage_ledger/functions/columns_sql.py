"""The calendar and label columns stated in portable SQL (DuckDB dialect), for tests."""

from ..sources.ledger_sql import with_ledger

_KEY = "entity_id, fiscal_year, quarter, kind, name, fiscal_month"
_MONTHS = "['Jul','Aug','Sep','Oct','Nov','Dec','Jan','Feb','Mar','Apr','May','Jun']"
_MONTH_END = ("last_day(make_date(CASE WHEN fiscal_month <= 6 THEN fiscal_year - 1 "
              "ELSE fiscal_year END, (fiscal_month + 5) % 12 + 1, 1))")

FISCAL_CALENDAR_SQL = with_ledger(f"""
SELECT {_KEY}, (fiscal_month + 5) % 12 + 1 AS calendar_month,
       CASE WHEN fiscal_month <= 6 THEN fiscal_year - 1 ELSE fiscal_year END AS calendar_year,
       {_MONTHS}[fiscal_month] AS month_name, (fiscal_month + 2) // 3 AS month_quarter,
       fiscal_month % 3 = 0 AS is_quarter_end
FROM ledger""")

MONTH_END_DATES_SQL = with_ledger(f"""
SELECT {_KEY}, {_MONTH_END} AS month_end, strftime({_MONTH_END}, '%m/%y') AS month_label
FROM ledger""")

ACTUAL_PROJECTED_SPLIT_SQL = with_ledger(f"""
SELECT {_KEY}, amount, fiscal_month <= 3 * quarter AS is_actual,
       fiscal_month >= 3 * quarter AS in_projected_segment
FROM ledger""")

VINTAGE_LABELS_SQL = """
SELECT fiscal_year, quarter, printf('FY%02d', fiscal_year % 100) AS year_tag,
       printf('FY%02d Q%d', fiscal_year % 100, quarter) AS vintage_tag,
       CASE WHEN quarter = 1 THEN fiscal_year - 1 ELSE fiscal_year END AS prior_fiscal_year,
       CASE WHEN quarter = 1 THEN 4 ELSE quarter - 1 END AS prior_quarter,
       printf('FY%02d Q%d', (CASE WHEN quarter = 1 THEN fiscal_year - 1 ELSE fiscal_year END) % 100,
              CASE WHEN quarter = 1 THEN 4 ELSE quarter - 1 END) AS prior_tag
FROM (SELECT DISTINCT fiscal_year, quarter FROM filings)"""

CURRENCY_LABELS_SQL = with_ledger(f"""
SELECT {_KEY},
  CASE WHEN amount IS NULL THEN NULL
       ELSE (CASE WHEN amount < 0 THEN '-$' ELSE '$' END) || format('{{:,.0f}}', abs(amount)) || 'M'
  END AS amount_label,
  CASE WHEN amount IS NULL THEN NULL
       WHEN amount < 1000 THEN (CASE WHEN amount < 0 THEN '-$' ELSE '$' END)
                               || format('{{:,.0f}}', abs(amount)) || 'M'
       ELSE '$' || format('{{:,.1f}}', amount / 1000) || 'B'
  END AS label_b
FROM ledger""")
