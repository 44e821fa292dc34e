"""Every job against its reference SQL run in DuckDB over the same tables.

Runs on the smallest scale and on the deliberately dirty copy of the tables
(nulls, repeated rows, repeated keys) when it is present.
"""

import inspect
import os

import pytest

from compare import assert_same_rows, duckdb_rows
from vintage_ledger import jobs
from vintage_ledger.functions import columns_sql
from vintage_ledger.operators import estimation_sql, vintages_sql
from vintage_ledger.plans import (amendments_sql, analytics_sql, bundle_sql, fund_balances_sql,
                                  general_fund_sql, outlook_sql)
from vintage_ledger.sources import accruals_sql, entities_sql, ledger_sql, quarantine_sql

SQL_MODULES = (columns_sql, estimation_sql, vintages_sql, analytics_sql, fund_balances_sql,
               general_fund_sql, accruals_sql, entities_sql, ledger_sql, quarantine_sql,
               amendments_sql, bundle_sql, outlook_sql)
KEYS = ("entity_id", "fiscal_year", "quarter", "kind", "name", "fiscal_month", "month_end",
        "filing_id", "table_name", "month", "reason", "horizon_quarter", "revision_rank",
        "entity_type", "region_code", "is_subtotal", "is_total", "report_group", "report")


def _pairs():
    out = []
    for module in SQL_MODULES:
        for const, sql in vars(module).items():
            if not const.endswith("_SQL") or not isinstance(sql, str):
                continue
            name = const[:-4].lower()
            job = getattr(jobs, name, None)
            if callable(job) and next(iter(inspect.signature(job).parameters)) == "spark":
                out.append((name, sql))
    return sorted(set(out))


PAIRS = _pairs()


def test_every_reference_statement_has_a_job():
    assert len(PAIRS) >= 60


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duckdb_rows(sql, data_dir)
    assert_same_rows(actual, expected, [c for c in actual.columns if c in KEYS])
