"""Checks across lines and reports: fund sums, the General Fund's movement, revision bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import (CONSOLIDATED_CASH, FLOW_KINDS, GENERAL_FUND, TOTAL_DISBURSEMENTS, TOTAL_RECEIPTS,
                     TRAN)
from ..sources.filings import VINTAGE

OTHER_FUNDS = ("Grants Fund", "Total Capital Funds", "Other Funds")
#: The most that rounding five amounts to a thousandth can shift their sum.
ROUNDING = 0.0025


def _amount(name: str) -> Column:
    return F.max(F.when(F.col("name") == name, F.col("amount")))


def fund_identity_check(balances: DataFrame) -> DataFrame:
    """Per report, the months whose Consolidated Cash is not the sum of the other funds.

    A fund without any amount in the whole report is one the entity lacks and counts
    as 0; a month that lacks another amount cannot be checked.
    """
    funds = (GENERAL_FUND, *OTHER_FUNDS)
    months = balances.groupBy(*VINTAGE, "fiscal_month").agg(
        _amount(CONSOLIDATED_CASH).alias("total"), *[_amount(f).alias(f"fund{i}") for i, f in enumerate(funds)])
    # At most twelve months a report, so a report's months fit in one row.
    row = F.struct("fiscal_month", "total", *[f"fund{i}" for i in range(len(funds))])
    reports = months.groupBy(*VINTAGE).agg(
        F.array_sort(F.collect_list(row)).alias("months"),
        *[F.count(f"fund{i}").alias(f"has{i}") for i in range(len(funds))])

    def difference(month: Column) -> Column:
        parts = [F.coalesce(month[f"fund{i}"], F.when(F.col(f"has{i}") == 0, F.lit(0.0)))
                 for i in range(len(funds))]
        return F.struct(month["fiscal_month"].alias("month"),
                        (month["total"] - parts[0] - parts[1] - parts[2] - parts[3]).alias("difference"))

    checked = F.filter(F.transform("months", difference), lambda m: m["difference"].isNotNull())
    # Amounts have three decimals: nine keep binary fractions from deciding at the border.
    off = F.filter("checked", lambda m: F.round(F.abs(m["difference"]), 9) > ROUNDING)
    worst = F.array_max(F.transform("off", lambda m: F.struct(
        F.round(F.abs(m["difference"]), 9), -m["month"], m["difference"].alias("difference"))))
    return (reports.withColumn("checked", checked).withColumn("off", off)
            .select(*VINTAGE, F.size("checked").alias("checked_months"),
                    F.transform("off", lambda m: m["month"]).alias("off_months"),
                    worst["difference"].alias("largest_difference")))


def general_fund_rollforward(ledger: DataFrame) -> DataFrame:
    """Months whose General Fund balance moved by more than receipts, spending and borrowing."""
    this_month = ledger.withColumn("role", F.lit("now"))
    # A balance is also the next month's opening one.
    opening = (ledger.where((F.col("name") == GENERAL_FUND) & (F.col("fiscal_month") < 12))
               .withColumn("fiscal_month", (F.col("fiscal_month") + 1).cast("int")).withColumn("role", F.lit("before")))
    amount = {name: F.max(F.when((F.col("role") == "now") & (F.col("name") == name), F.col("amount")))
              for name in (GENERAL_FUND, TOTAL_RECEIPTS, TOTAL_DISBURSEMENTS, TRAN)}
    before = F.max(F.when(F.col("role") == "before", F.col("amount")))
    return (this_month.unionByName(opening).groupBy(*VINTAGE, "fiscal_month")
            .agg((amount[GENERAL_FUND] - before).alias("balance_change"),
                 (amount[TOTAL_RECEIPTS] - amount[TOTAL_DISBURSEMENTS] + amount[TRAN]).alias("net_flow"))
            .withColumn("difference", F.col("balance_change") - F.col("net_flow"))
            .where((F.col("fiscal_month") > 1) & (F.round(F.abs("difference"), 9) > ROUNDING)))


def revision_bias_by_line(ledger: DataFrame) -> DataFrame:
    """Mean and spread over the years of each line's revision from first to final report.

    A line's twelve months share one row from the start: a row for each month would take several
    times the memory before the reports of a year meet.
    """
    def amount(quarter: int, month: int) -> Column:
        return F.max(F.when((F.col("quarter") == quarter) & (F.col("fiscal_month") == month), F.col("amount")))

    line = ("entity_id", "kind", "name")
    months = F.array_compact(F.array(*[amount(4, m) - amount(1, m) for m in range(1, 13)]))
    return (ledger.where(F.col("kind").isin(*FLOW_KINDS) & F.col("quarter").isin(1, 4))
            .groupBy(*line, "fiscal_year").agg(months.alias("months")).where(F.size("months") > 0)
            .select(*line, F.aggregate("months", F.lit(0.0), lambda total, m: total + m).alias("revision"))
            .groupBy(*line).agg(F.count("*").alias("years"), F.avg("revision").alias("mean_revision"),
                                F.when(F.count("*") > 1, F.stddev_samp("revision")).alias("revision_spread")))
