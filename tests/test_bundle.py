"""The report bundle and its backfill over several vintages agree with each other."""

import os
import uuid

from compare import assert_same_rows
from vintage_ledger import jobs
from vintage_ledger.model import AsOf
from vintage_ledger.plans import bundle as B
from vintage_ledger.sources.store import work_dir


def test_quarter_rules():
    assert [len(B.reports_for(q)) for q in (1, 2, 3, 4)] == [13, 18, 18, 15]
    assert ("general_fund", "fund_balance_revisions") in B.reports_for(4)
    assert ("fund_balances", "change_in_eoy_balance_projection") not in B.reports_for(1)


def test_backfill_equals_bundle_per_vintage(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    vintages = [AsOf(2026, 1), AsOf(2026, 2), AsOf(2025, 3), AsOf(2025, 4), AsOf(2008, 2)]
    single = work_dir(spark, data_dir, "bundle-test", uuid.uuid4().hex)
    manifests = {}
    for v in vintages:
        rows = jobs.report_bundle(spark, data_dir, v, out=single).collect()
        manifests[v] = {(r.report_group, r.report): r.row_count for r in rows}
    rerun = jobs.report_bundle(spark, data_dir, vintages[1], out=single).collect()
    assert {(r.report_group, r.report): r.row_count for r in rerun} == manifests[vintages[1]]

    many = work_dir(spark, data_dir, "backfill-test", uuid.uuid4().hex)
    with jobs.stored_once(spark, data_dir) as reads:
        out = B.report_bundle_backfill(
            spark, lambda report, quarter, years: jobs.report_for_as_of_years(
                spark, reads, report, quarter, years), vintages, os.path.join(many, "reports"))
    got = {}
    for r in out.collect():
        got.setdefault(AsOf(r.fiscal_year, r.quarter), {})[(r.report_group, r.report)] = \
            r.row_count
    assert got == manifests
    for v in vintages:
        for group, report in B.reports_for(v.quarter):
            a = spark.read.parquet(B.report_path(single, group, report, v))
            b = spark.read.parquet(B.report_path(os.path.join(many, "reports"), group, report, v))
            assert a.columns == b.columns, (report, a.columns, b.columns)
            assert_same_rows(a.toPandas(), b.toPandas(), list(a.columns))
