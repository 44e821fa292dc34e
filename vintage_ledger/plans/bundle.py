"""Producing every report valid for one quarter as stored tables, with a manifest.

Each report is written to its own folder under its group, one sub-folder per
as-of vintage (``as_of_year=Y/as_of_quarter=Q``), so one report's history is a
single partitioned table.  Writing an as-of folder replaces it as a whole.
Spark's commit protocol makes a report's files visible only when its job
commits, so a stopped run can leave a report missing or at its earlier
output but never half written; the manifest, which counts rows from the
written tables in one job over all of them, is written last, and a rerun
replaces every report of the vintage.

Reports are independent Spark jobs; they are submitted from a few driver
threads so that small reports do not wait on each other.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..model import AsOf, as_of as to_as_of

GENERAL_FUND_GROUP = "general_fund"
FUND_BALANCES_GROUP = "fund_balances"

#: Every report's group and the quarters it is written in.  The first report of a year has no
#: earlier one of that year to compare with; the last one has no projections left.
REPORTS: dict[str, tuple[str, tuple[int, ...]]] = {
    "actual_balance_vs_last_quarters_projection": (FUND_BALANCES_GROUP, (2, 3, 4)),
    "annual_changes_in_revenue": (GENERAL_FUND_GROUP, (1, 2, 3, 4)),
    "annual_changes_in_spending": (GENERAL_FUND_GROUP, (1, 2, 3, 4)),
    "annual_tran": (GENERAL_FUND_GROUP, (1, 2, 3, 4)),
    "balance_changes_since_last_quarter": (GENERAL_FUND_GROUP, (2, 3, 4)),
    "change_in_eoy_balance_projection": (FUND_BALANCES_GROUP, (2, 3)),
    "fund_balance_revisions": (GENERAL_FUND_GROUP, (4,)),
    "historical_accuracy_of_eoy_projection": (FUND_BALANCES_GROUP, (1, 2, 3)),
    "historical_accuracy_of_revenue_projection": (GENERAL_FUND_GROUP, (1, 2, 3)),
    "historical_accuracy_of_spending_projection": (GENERAL_FUND_GROUP, (1, 2, 3)),
    "historical_annual_balance_changes": (FUND_BALANCES_GROUP, (1, 2, 3, 4)),
    "historical_annual_cash_flows": (GENERAL_FUND_GROUP, (1, 2, 3, 4)),
    "historical_eoq_balances": (FUND_BALANCES_GROUP, (1, 2, 3, 4)),
    "historical_monthly_cash_flows": (GENERAL_FUND_GROUP, (1, 2, 3, 4)),
    "monthly_actuals_this_quarter": (GENERAL_FUND_GROUP, (1, 2, 3, 4)),
    "quarter_totals_vs_last_year": (GENERAL_FUND_GROUP, (1, 2, 3, 4)),
    "revenue_changes_since_last_quarter": (GENERAL_FUND_GROUP, (2, 3, 4)),
    "spending_changes_since_last_quarter": (GENERAL_FUND_GROUP, (2, 3, 4)),
    "this_year_vs_last_year": (FUND_BALANCES_GROUP, (1, 2, 3, 4)),
}

MANIFEST_SCHEMA = "report_group string, report string, row_count bigint"


def reports_for(quarter: int) -> list[tuple[str, str]]:
    """(group, report) pairs valid in a quarter: 13, 18, 18 and 15 in Q1-Q4."""
    return [(group, report) for report, (group, quarters) in REPORTS.items() if quarter in quarters]


def report_path(out: str, group: str, report: str, v: AsOf) -> str:
    return os.path.join(out, group, report, f"as_of_year={v.year}", f"as_of_quarter={v.quarter}")


def manifest_path(out: str, v: AsOf) -> str:
    return os.path.join(out, "_manifest", f"as_of_year={v.year}", f"as_of_quarter={v.quarter}")


def report_bundle(spark: SparkSession, build: Callable[[str, AsOf], DataFrame], as_of, out: str,
                  threads: int = 4) -> DataFrame:
    """Write every report valid at ``as_of`` under ``out`` and return the manifest.

    ``build(report, as_of)`` returns the report's DataFrame.
    """
    v = to_as_of(as_of)
    selected = reports_for(v.quarter)

    def write(item):
        group, report = item
        build(report, v).write.mode("overwrite").parquet(report_path(out, group, report, v))
        return item

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(write, selected))
    counts = None
    for group, report in selected:
        part = (spark.read.parquet(report_path(out, group, report, v))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(group).alias("report_group"), F.lit(report).alias("report"),
                        "row_count"))
        counts = part if counts is None else counts.unionByName(part)
    counts.coalesce(1).write.mode("overwrite").parquet(manifest_path(out, v))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(out, v))


def report_bundle_backfill(spark: SparkSession,
                           frames_for: Callable[[str, int, list[int]], DataFrame],
                           as_ofs, out: str) -> DataFrame:
    """Write the bundle of every as-of vintage in ``as_ofs`` and return all manifests.

    ``frames_for(report, quarter, years)`` returns the report for every as-of
    vintage (year, quarter) with year in ``years``, tagged with as_of_year
    and as_of_quarter.  Each report is written once, partitioned by as-of
    vintage, into the same folders a per-vintage bundle writes; dynamic
    partition overwrite replaces the vintages that have rows.  The rows of each
    vintage are counted on the way, and one without any gets an empty table, so
    that nothing older stays in its place.  ``as_ofs`` is the list of filed
    (fiscal_year, quarter) pairs, at most four per fiscal year.
    """
    vintages = sorted({to_as_of(v) for v in as_ofs})
    wanted: dict[tuple[str, str], list[AsOf]] = {}
    for v in vintages:
        for item in reports_for(v.quarter):
            wanted.setdefault(item, []).append(v)
    for (group, report), vs in wanted.items():
        union = None
        for quarter in sorted({v.quarter for v in vs}):
            years = [v.year for v in vs if v.quarter == quarter]
            frame = frames_for(report, quarter, years)
            union = frame if union is None else union.unionByName(frame)
        written = Observation()
        rows_of = [F.count_if((F.col("as_of_year") == v.year) & (F.col("as_of_quarter") == v.quarter))
                   .alias(f"{v.year}_{v.quarter}") for v in vs]
        (union.observe(written, *rows_of).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of_year", "as_of_quarter").parquet(os.path.join(out, group, report)))
        empty = spark.createDataFrame([], union.drop("as_of_year", "as_of_quarter").schema)
        for v in vs:
            if not written.get[f"{v.year}_{v.quarter}"]:
                empty.write.mode("overwrite").parquet(report_path(out, group, report, v))
    expected = spark.createDataFrame(
        [(v.year, v.quarter, g, r) for (g, r), vs in wanted.items() for v in vs],
        "as_of_year int, as_of_quarter int, report_group string, report string")
    counts = None
    for group, report in wanted:
        part = (spark.read.parquet(os.path.join(out, group, report))
                .groupBy("as_of_year", "as_of_quarter").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.col("as_of_year").cast("int"), F.col("as_of_quarter").cast("int"),
                        F.lit(group).alias("report_group"), F.lit(report).alias("report"),
                        "row_count"))
        counts = part if counts is None else counts.unionByName(part)
    manifest = (expected.join(counts, ["as_of_year", "as_of_quarter", "report_group", "report"],
                              "left")
                .select("as_of_year", "as_of_quarter", "report_group", "report",
                        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")))
    (manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of_year", "as_of_quarter").parquet(os.path.join(out, "_manifest")))
    return (spark.read.parquet(os.path.join(out, "_manifest"))
            .select(F.col("as_of_year").cast("int").alias("fiscal_year"),
                    F.col("as_of_quarter").cast("int").alias("quarter"),
                    "report_group", "report", "row_count"))
