"""Physical plans: no single-partition exchange, no Python evaluation, pruned partitions."""

import inspect
import os
from datetime import datetime

import pytest

from ledger_rows import filings, statement
from vintage_ledger import jobs
from vintage_ledger.model import STATEMENT_LINES
from vintage_ledger.sources import tables
from vintage_ledger.sources.ledger import LedgerSource, StoredLedgerSource
from vintage_ledger.sources.store import work_dir
from vintage_ledger.sources.tables import CashTables
from vintage_ledger.streaming import ingest

# Jobs that write tables, and the two whose single-partition step is bounded:
# a top-100 ranking and a one-row scalar subquery.
SKIPPED = {"statement_ingest", "filing_quarantine", "report_bundle", "report_bundle_backfill",
           "source", "report_frame", "report_for_as_of_years", "stored_once",
           "largest_revisions", "vintage_completeness"}
PYTHON_ALLOWED = {"entity_directory_clean"}


def _jobs():
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in SKIPPED or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", _jobs())
def test_no_single_partition_exchange(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_stored_ledger_prunes_vintage_partitions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    path = work_dir(spark, data_dir, "plan-test-ledger")
    jobs.statement_ingest(spark, data_dir, out=path)
    stored = StoredLedgerSource(CashTables(spark, data_dir), path)
    plan = _plan(jobs.compare_to_last_quarter(spark, stored))
    assert "PartitionFilters: [" in plan and "fiscal_year" in plan.split("PartitionFilters: [")[1]


@pytest.mark.parametrize("name", ["annual_tran", "ledger_changes_since", "amendment_deltas"])
def test_statement_rows_are_never_broadcast(spark, data_root, name):
    """However small its files, a statement's rows stay on the executors."""
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    hashed = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    joins = [line for line in hashed if "Join [filing_id#" in line]
    assert joins and all("ShuffledHashJoin" in line and "BuildRight" in line for line in joins
                         if "Inner" in line), joins


def test_landed_statement_rows_are_never_broadcast(spark, tmp_path):
    """Newly landed rows touch their own vintage and their filing's, without leaving the executors."""
    filings(spark, [(1, 1, 2020, 1, datetime(2019, 10, 1))]).write.parquet(str(tmp_path / "filings"))
    for table, lines in STATEMENT_LINES.items():
        rows = [(1, 1, 2020, 2, month, *[1.0 for _ in lines]) for month in (7, 8)]
        statement(spark, table, rows).write.parquet(str(tmp_path / table))
    landed = {t: ingest._landed(spark, str(tmp_path), t) for t in ingest.STREAMED_TABLES}
    _, touched = ingest._fresh_and_touched(spark, landed, str(tmp_path / "folded"))
    plan = touched._jdf.queryExecution().sparkPlan().toString().splitlines()
    joins = [line for line in plan if "Join [filing_id#" in line]
    assert joins and all("ShuffledHashJoin" in line and "BuildRight" in line for line in joins), joins
    assert {tuple(r) for r in touched.collect()} == {(2020, 1), (2020, 2)}


@pytest.mark.parametrize("report", ["fund_balance_revisions", "cash_to_accrual_band_all_years"])
def test_audits_are_never_broadcast(spark, data_root, report):
    """Copied to every later as-of year, the audits of a small file may be many."""
    data_dir = os.path.join(data_root, "sf0.001")
    df = (jobs.report_for_as_of_years(spark, data_dir, report, 4, range(2010, 2020))
          if report == "fund_balance_revisions" else getattr(jobs, report)(spark, data_dir))
    joins = [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "LeftOuter" in line]
    assert joins and all("SortMergeJoin" in line for line in joins), joins


def test_revisions_are_not_held_month_by_month(spark, data_root):
    """The months of a line share one group before the reports of a year meet."""
    plan = jobs.revision_bias_by_line(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().sparkPlan()
    keys = [line.split("functions=")[0] for line in plan.toString().splitlines() if "Aggregate(" in line]
    assert any("fiscal_year#" in k for k in keys) and not any("fiscal_month#" in k for k in keys), keys


def test_large_statements_are_dealt_over_tasks_by_their_rows(spark, data_root, monkeypatch):
    """Few bytes may be many rows, so Spark must not merge the tasks that sort them."""
    data_dir = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    plan = _plan(jobs.reconciled_outlook(spark, data_dir))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(filing_id#" in line]
    wanted = [max(-(-CashTables(spark, data_dir).statement(t).count() // 100), spark.sparkContext.defaultParallelism)
              for t in ("receipts", "disbursements", "fund_balances")]
    assert sorted(int(line.split("), REPARTITION_BY_NUM")[0].split(", ")[-1]) for line in dealt) == sorted(wanted * 2)


def test_wide_rows_are_gathered_for_the_stored_ledger(spark, data_root):
    """A month's amounts move as one row, and become ledger rows where they are written."""
    ledger = LedgerSource(CashTables(spark, os.path.join(data_root, "sf0.001"))).to_store()
    plan = _plan(ledger)
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert plan.index("Generate posexplode(amounts") < plan.index("REBALANCE_PARTITIONS_BY_COL")


def test_fresh_rows_are_read_once_to_find_what_they_touch(spark, tmp_path):
    filings(spark, [(1, 1, 2020, 1, datetime(2019, 10, 1))]).write.parquet(str(tmp_path / "filings"))
    rows = [(f, 1, 2020, f, 7, *[1.0 for _ in STATEMENT_LINES["receipts"]]) for f in (1, 2)]
    statement(spark, "receipts", rows).write.parquet(str(tmp_path / "receipts"))
    landed = {t: ingest._landed(spark, str(tmp_path), t) for t in ingest.STREAMED_TABLES}
    _, touched = ingest._fresh_and_touched(spark, landed, str(tmp_path / "folded"))
    # The new filings, the new receipts, and all filings to find the receipts' own.
    assert _plan(touched).count("FileScan") == 3
    assert {tuple(r) for r in touched.collect()} == {(2020, 1), (2020, 2)}
