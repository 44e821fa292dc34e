"""The report bundle's manifest stated in portable SQL (DuckDB dialect), for tests.

At the default as-of vintage FY2026 Q2, the manifest lists the row count of
each report valid in Q2, computed from that report's own reference statement.
"""

from ..operators import estimation_sql
from . import fund_balances_sql, general_fund_sql
from .bundle import reports_for


def _statement(report: str) -> str:
    for module in (general_fund_sql, fund_balances_sql, estimation_sql):
        sql = getattr(module, report.upper() + "_SQL", None)
        if sql is not None:
            return sql
    raise KeyError(report)


REPORT_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT '{group}' AS report_group, '{report}' AS report, "
    f"(SELECT count(*) FROM ({_statement(report)})) AS row_count"
    for group, report in reports_for(2))
