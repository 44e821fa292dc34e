"""The year-end outlook, cash risks and revision bridge in portable SQL (DuckDB dialect), for tests."""

from ..operators.vintages_sql import compare_select, projection_accuracy_select
from ..sources.ledger_sql import with_ledger

YEAR_END_OUTLOOK_SQL = with_ledger(f""",
fund AS ({projection_accuracy_select(2026, 2, 'Fund Balance')}),
revenue AS ({projection_accuracy_select(2026, 2, 'Revenue')}),
spending AS ({projection_accuracy_select(2026, 2, 'Spending')}),
errors AS (SELECT entity_id, name, count(error) AS years, avg(error) AS mean, min(error) AS least, max(error) AS most
           FROM (FROM fund UNION ALL FROM revenue UNION ALL FROM spending) GROUP BY ALL),
now AS (SELECT entity_id, name,
               CASE WHEN name = 'General Fund' THEN max(amount) FILTER (WHERE fiscal_month = 12)
                    ELSE coalesce(sum(amount), 0) END AS projected
        FROM ledger WHERE fiscal_year = 2026 AND quarter = 2
          AND name IN ('General Fund', 'Total Cash Receipts', 'Total Disbursements') GROUP BY entity_id, name)
SELECT entity_id, name, projected, coalesce(years, 0) AS years, projected + mean AS expected,
       projected + least AS low, projected + most AS high
FROM now LEFT JOIN errors USING (entity_id, name)""")

YEAR_END_REVISION_BRIDGE_SQL = with_ledger(f""",
c AS ({compare_select(2026, 2, 2026, 1)}),
moved AS (SELECT entity_id, change AS revision FROM c
          WHERE kind = 'Fund Balance' AND name = 'General Fund' AND fiscal_month = 12 AND change IS NOT NULL),
drivers AS (SELECT entity_id, c.kind, c.name, sum(CASE WHEN c.kind = 'Spending' THEN -change ELSE change END) AS effect
            FROM c JOIN line_catalog l ON l.kind = c.kind AND l.name = c.name
            WHERE change IS NOT NULL AND ((c.kind IN ('Revenue', 'Spending') AND NOT l.is_total) OR c.name = 'TRAN')
            GROUP BY ALL),
every_row AS (SELECT entity_id, kind, name, effect FROM drivers
              UNION ALL
              SELECT entity_id, 'Unexplained', 'Unexplained',
                     revision - coalesce((SELECT sum(effect) FROM drivers d WHERE d.entity_id = m.entity_id), 0)
              FROM moved m)
SELECT entity_id, kind, name, round(effect, 3) AS effect, round(revision, 3) AS balance_revision
FROM every_row JOIN moved USING (entity_id)""")

CASH_SHORTFALL_RISK_SQL = with_ledger(""",
f AS (SELECT * FROM ledger WHERE name = 'General Fund' AND fiscal_month > 6 AND amount IS NOT NULL),
now AS (SELECT entity_id, fiscal_month, amount FROM f WHERE fiscal_year = 2026 AND quarter = 2),
b AS (SELECT n.entity_id, p.fiscal_year, n.fiscal_month, round(n.amount + a.amount - p.amount, 3) AS balance
      FROM now n
      JOIN f p ON p.entity_id = n.entity_id AND p.fiscal_month = n.fiscal_month AND p.quarter = 2 AND p.fiscal_year < 2026
      JOIN f a ON a.entity_id = n.entity_id AND a.fiscal_month = n.fiscal_month AND a.quarter = 4
              AND a.fiscal_year = p.fiscal_year),
s AS (SELECT entity_id, count(DISTINCT fiscal_year) AS scenarios,
             count(DISTINCT fiscal_year) FILTER (WHERE balance < 0) AS shortfalls, min(balance) AS worst_balance
      FROM b GROUP BY entity_id)
SELECT entity_id, (SELECT min(amount) FROM now WHERE now.entity_id = e.entity_id) AS projected_low,
       coalesce(scenarios, 0) AS scenarios, coalesce(shortfalls, 0) AS shortfalls,
       shortfalls / scenarios AS shortfall_share, worst_balance,
       (SELECT min(fiscal_month) FROM b WHERE b.entity_id = e.entity_id AND b.balance = s.worst_balance) AS worst_month
FROM (SELECT DISTINCT entity_id FROM now) e LEFT JOIN s USING (entity_id)""")

NEXT_YEAR_BORROWING_NEED_SQL = with_ledger(""",
y AS (SELECT entity_id, name, fiscal_year, sum(amount) AS s FROM ledger
      WHERE quarter = 4 AND fiscal_year < 2026 AND name IN ('Total Cash Receipts', 'Total Disbursements')
      GROUP BY ALL HAVING count(amount) = 12 AND sum(amount) <> 0),
share AS (SELECT l.entity_id, l.name, l.fiscal_month, avg(l.amount / y.s) AS share
          FROM ledger l JOIN y USING (entity_id, name, fiscal_year) WHERE l.quarter = 4 GROUP BY ALL),
v AS (SELECT * FROM ledger WHERE fiscal_year = 2026 AND quarter = 2),
total AS (SELECT entity_id, name, coalesce(sum(amount), 0) AS total FROM v GROUP BY ALL),
opening AS (SELECT entity_id, amount - coalesce((SELECT sum(amount) FROM v t
                                                 WHERE t.name = 'TRAN' AND t.entity_id = v.entity_id), 0) AS opening
            FROM v WHERE name = 'General Fund' AND fiscal_month = 12 AND amount IS NOT NULL),
b AS (SELECT entity_id, r.fiscal_month, opening + sum(rt.total * r.share - dt.total * d.share)
                 OVER (PARTITION BY entity_id ORDER BY r.fiscal_month) AS balance, opening
      FROM opening
      JOIN (SELECT * FROM share WHERE name = 'Total Cash Receipts') r USING (entity_id)
      JOIN (SELECT * FROM share WHERE name = 'Total Disbursements') d USING (entity_id)
      JOIN (SELECT * FROM total WHERE name = 'Total Cash Receipts') rt USING (entity_id)
      JOIN (SELECT * FROM total WHERE name = 'Total Disbursements') dt USING (entity_id)
      WHERE r.fiscal_month = d.fiscal_month)
SELECT entity_id, round(any_value(opening), 3) AS opening_balance, round(min(balance), 3) AS low_balance,
       arg_min(fiscal_month, balance) AS low_month, round(greatest(-min(balance), 0), 3) AS borrowing_need
FROM b GROUP BY entity_id""")
