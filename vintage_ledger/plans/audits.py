"""Cash balances as they were known when a year's accounts were audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..model import GENERAL_FUND

_YEAR = ("entity_id", "fiscal_year")


def _known(amount):
    return F.nanvl(amount, F.lit(None).cast("double"))


def cash_known_at_audit(audits: DataFrame, filings: DataFrame, fund_balances: DataFrame,
                        ledger: DataFrame) -> DataFrame:
    """One row per audited figure, with the June General Fund balance that was current at that time.

    The current report is the one for the latest quarter of the year that was submitted by the audit;
    of its filings the latest counts.  ``known_cash`` is NULL where that filing lacks the balance, and
    ``filing_id`` and ``quarter`` too where nothing had been filed.  ``latest_cash`` is the balance of the
    year's final report in today's ``ledger``.  NaN counts as NULL.

    A year's audits cut time into spans.  Each filing falls into one of them, spans keep their best
    filing, and the few spans of a year are then run through in order, so no filing is paired with
    every audit after it.
    """
    audits = audits.groupBy(*_YEAR, "audited_at").agg(F.max(_known(F.col("accrual_balance"))).alias("accrual_balance"))
    times = audits.groupBy(*_YEAR).agg(F.sort_array(F.collect_set("audited_at")).alias("times"))
    before = F.filter("times", lambda t: t < F.col("submitted_at"))
    best = (filings.join(times, list(_YEAR)).where(F.col("submitted_at") <= F.element_at("times", -1))
            .select(*_YEAR, F.element_at("times", F.size(before) + 1).alias("audited_at"),
                    F.struct("quarter", "submitted_at", "filing_id").alias("filing"))
            .groupBy(*_YEAR, "audited_at").agg(F.max("filing").alias("filing")))
    so_far = Window.partitionBy(*_YEAR).orderBy("audited_at")
    current = (audits.join(best, [*_YEAR, "audited_at"], "left").withColumn("filing", F.max("filing").over(so_far))
               .select(*_YEAR, "audited_at", "accrual_balance", "filing.filing_id", "filing.quarter"))
    june = (fund_balances.where("month = 6").groupBy("filing_id")
            .agg(F.max(_known(F.col("general_fund"))).alias("known_cash")))
    latest = (ledger.where((F.col("quarter") == 4) & (F.col("fiscal_month") == 12) & (F.col("name") == GENERAL_FUND))
              .select(*_YEAR, _known(F.col("amount")).alias("latest_cash")))
    return (current.join(june, "filing_id", "left").join(latest, list(_YEAR), "left")
            .select(*_YEAR, "audited_at", "accrual_balance", "filing_id", "quarter", "known_cash", "latest_cash"))
