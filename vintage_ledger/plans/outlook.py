"""Where the year will end: corrected outlooks, the risk of running short, and why the projected year end moved."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import C
from ..model import (AsOf, BALANCE_SHEET, FLOW_KINDS, FUND_BALANCE, GENERAL_FUND, REVENUE, SPENDING,
                     TOTAL_DISBURSEMENTS, TOTAL_NAME_OF_KIND, TOTAL_RECEIPTS, TRAN, as_of as to_as_of)
from ..operators import vintages as V
from .analytics import monthly_seasonality_profile

UNEXPLAINED = "Unexplained"


def _past_errors(ledger: DataFrame, v: AsOf, wanted: Column) -> DataFrame:
    """Each wanted line's projected year, beside the errors that earlier years' projections made.

    An error is a past year's final value minus the projection its quarter-Q report gave.  The
    ledger is aggregated once to a value per year, then once over the years.
    """
    if v.quarter == 4:
        raise ValueError("a final report has nothing left to project")
    past = (C.fiscal_year < v.year) & C.quarter.isin(v.quarter, 4)

    def value(quarter: int):
        rows = C.quarter == quarter
        return F.when(C.kind == FUND_BALANCE, V.annual_value(FUND_BALANCE, rows)).otherwise(
            V.annual_value(SPENDING, rows))

    years = (ledger.where(wanted & (past | V.vintage_is(v)))
             .groupBy("entity_id", "kind", "name", "fiscal_year")
             .agg(value(v.quarter).alias("projected"), value(4).alias("actual"),
                  F.count_if(C.quarter == v.quarter).alias("projections"),
                  F.count_if(C.quarter == 4).alias("finals")))
    is_now = C.fiscal_year == v.year
    error = F.when(~is_now & (C.projections > 0) & (C.finals > 0), C.actual - C.projected)
    # Equal months may add up differently in their last digits, which is no error.
    squared = F.pow(F.round(error, 6), F.lit(2))
    return (years.groupBy("entity_id", "kind", "name")
            .agg(F.max(F.when(is_now, C.projected)).alias("projected"), F.count_if(is_now).alias("reported"),
                 F.count(error).alias("years"), F.avg(error).alias("mean"),
                 F.min(error).alias("least"), F.max(error).alias("most"), F.avg(squared).alias("spread"))
            .where(C.reported > 0))


def year_end_outlook(ledger: DataFrame, as_of) -> DataFrame:
    """Projected year-end figures, corrected by the errors of earlier years' projections.

    ``expected`` adds the mean error to this year's projection, ``low`` and ``high`` add the
    smallest and the largest; all three are NULL without a past error.
    """
    wanted = C.name.isin(TOTAL_RECEIPTS, TOTAL_DISBURSEMENTS, GENERAL_FUND)
    return (_past_errors(ledger, to_as_of(as_of), wanted)
            .select("entity_id", "name", "projected", "years", (C.projected + C.mean).alias("expected"),
                    (C.projected + C.least).alias("low"), (C.projected + C.most).alias("high")))


def _reconcile(rows: pd.DataFrame) -> pd.DataFrame:
    """One entity's expected values, moved as little as its sums allow; at most one row per line."""
    rows = rows.assign(reconciled=np.nan)
    used = rows[(rows.name_ != GENERAL_FUND) | rows.expected.notna()]
    expected, spread = used.expected.to_numpy(float), used.spread.to_numpy(float)
    if not len(used) or np.isnan(expected).any():
        return rows.drop(columns="spread")
    is_total = {kind: (used.name_ == name).to_numpy(float) for kind, name in TOTAL_NAME_OF_KIND.items()}
    sums = [2 * total - (used.kind == kind).to_numpy(float) for kind, total in is_total.items() if total.any()]
    values = [0.0] * len(sums)
    fund = (used.name_ == GENERAL_FUND).to_numpy(float)
    if fund.any() and len(sums) == len(is_total):
        sums.append(fund - is_total[REVENUE] + is_total[SPENDING])
        values.append(sums[-1] @ used.projected.to_numpy(float))
    result = expected
    if sums:
        a, b = np.array(sums), np.array(values)
        result = expected - spread * (a.T @ np.linalg.lstsq((a * spread) @ a.T, a @ expected - b, rcond=None)[0])
        if np.abs(a @ result - b).max() > 1e-6 * max(1.0, np.abs(expected).max()):
            return rows.drop(columns="spread")
    rows.loc[used.index, "reconciled"] = result
    return rows.drop(columns="spread")


def reconciled_outlook(ledger: DataFrame, as_of) -> DataFrame:
    """Expected year-end values of every line, both totals and the General Fund that add up.

    Correcting each line by its own past errors breaks the sums between them.  ``reconciled``
    restores them by weighted least squares: lines whose projections were often wrong move most, those
    that were always right do not move.  Totals are the sums of their lines, and the General
    Fund departs from its projection by what receipts and disbursements do.  A sum is left out
    where its total was not reported, and the General Fund's where it has no expected value.  All
    values are NULL where a line has no past error or nothing satisfies the sums.
    """
    wanted = C.kind.isin(*FLOW_KINDS) | ((C.kind == FUND_BALANCE) & (C.name == GENERAL_FUND))
    # A pandas row has an attribute called name already.
    lines = _past_errors(ledger, to_as_of(as_of), wanted).select(
        "entity_id", "kind", C.name.alias("name_"), "projected", (C.projected + C.mean).alias("expected"), "spread")
    return (lines.groupBy("entity_id")
            .applyInPandas(_reconcile, "entity_id long, kind string, name_ string, projected double, "
                                       "expected double, reconciled double")
            .select("entity_id", "kind", C.name_.alias("name"), "projected",
                    F.nanvl("expected", F.lit(None)).alias("expected"),
                    F.nanvl("reconciled", F.lit(None)).alias("reconciled")))


def cash_shortfall_risk(ledger: DataFrame, as_of) -> DataFrame:
    """How often the General Fund would fall below zero if projections erred as in earlier years.

    Each past year with both a quarter-Q and a final report is a scenario: its errors, month by
    month, are added to this report's projected balances.
    """
    v = to_as_of(as_of)
    if v.quarter == 4:
        raise ValueError("a final report has nothing left to project")
    past = (C.fiscal_year < v.year) & C.quarter.isin(v.quarter, 4)
    rows = ledger.where((C.kind == FUND_BALANCE) & (C.name == GENERAL_FUND)
                        & (C.fiscal_month > v.last_actual_month) & (past | V.vintage_is(v)))
    months = (rows.groupBy("entity_id", "fiscal_month", "fiscal_year")
              .agg(F.max(F.when(C.quarter == v.quarter, C.amount)).alias("projected"),
                   F.max(F.when(C.quarter == 4, C.amount)).alias("actual")))
    is_now = C.fiscal_year == v.year
    now = F.max(F.when(is_now, C.projected)).over(Window.partitionBy("entity_id", "fiscal_month"))
    years = (months.withColumn("now", now).where(C.now.isNotNull())
             .withColumn("balance", F.when(~is_now, F.round(C.now + C.actual - C.projected, 3)))
             .groupBy("entity_id", "fiscal_year")
             .agg(F.min("now").alias("low"), F.min(F.when(C.balance.isNotNull(), F.struct("balance", "fiscal_month")))
                  .alias("worst")))
    scenarios, shortfalls = F.count("worst"), F.count_if(F.col("worst.balance") < 0)
    return (years.groupBy("entity_id")
            .agg(F.min("low").alias("projected_low"), scenarios.alias("scenarios"), shortfalls.alias("shortfalls"),
                 F.when(scenarios > 0, shortfalls / scenarios).alias("shortfall_share"), F.min("worst").alias("worst"))
            .select("entity_id", "projected_low", "scenarios", "shortfalls", "shortfall_share",
                    F.col("worst.balance").alias("worst_balance"), F.col("worst.fiscal_month").alias("worst_month")))


def next_year_borrowing_need(ledger: DataFrame, as_of, receipts_growth: float = 0.0,
                             disbursements_growth: float = 0.0) -> DataFrame:
    """Borrowing that keeps next year's General Fund from falling below zero, and its lowest month.

    This year's totals, grown by the given shares, are spread over the months as in earlier years.
    The year opens with the projected June balance, less the borrowing that is still to be repaid.
    """
    v = to_as_of(as_of)

    def total(name: str) -> Column:
        return F.when(F.count_if(C.name == name) > 0, V.sum_or_zero(F.when(C.name == name, C.amount)))

    june = (C.kind == FUND_BALANCE) & (C.name == GENERAL_FUND) & (C.fiscal_month == 12)
    report = (ledger.where(V.vintage_is(v)).groupBy("entity_id")
              .agg((total(TOTAL_RECEIPTS) * (1 + receipts_growth)).alias("receipts"),
                   (total(TOTAL_DISBURSEMENTS) * (1 + disbursements_growth)).alias("disbursements"),
                   (F.max(F.when(june, C.amount)) - V.sum_or_zero(F.when(C.name == TRAN, C.amount))).alias("opening"))
              .where(C.receipts.isNotNull() & C.disbursements.isNotNull() & C.opening.isNotNull()))
    shares = (monthly_seasonality_profile(ledger.where(C.fiscal_year < v.year))
              .groupBy("entity_id", "fiscal_month")
              .agg(F.max(F.when(C.name == TOTAL_RECEIPTS, C.avg_share)).alias("received"),
                   F.max(F.when(C.name == TOTAL_DISBURSEMENTS, C.avg_share)).alias("paid"))
              .where(C.received.isNotNull() & C.paid.isNotNull()))
    so_far = Window.partitionBy("entity_id").orderBy("fiscal_month")
    balance = C.opening + F.sum(C.receipts * C.received - C.disbursements * C.paid).over(so_far)
    return (report.join(shares, "entity_id").withColumn("balance", balance)
            .groupBy("entity_id").agg(F.first("opening").alias("opening"),
                                      F.min(F.struct("balance", "fiscal_month")).alias("low"))
            .select("entity_id", F.round("opening", 3).alias("opening_balance"),
                    F.round("low.balance", 3).alias("low_balance"), F.col("low.fiscal_month").alias("low_month"),
                    F.round(F.greatest(-F.col("low.balance"), F.lit(0.0)), 3).alias("borrowing_need")))


def year_end_revision_bridge(ledger: DataFrame, as_of) -> DataFrame:
    """Split the revision of each entity's projected June General Fund balance by its drivers.

    Drivers are the revenue and spending lines, without the totals, and borrowing; more
    spending lowers the balance.  What they leave over is the row ``Unexplained``, so an
    entity's effects add up to ``balance_revision``.  An entity has at most one driver for
    each line of the catalog, so its drivers fit in one row and need no join.
    """
    v = to_as_of(as_of)
    if v.quarter == 1:
        raise ValueError("the preceding report of a Q1 projects another year end")
    is_balance = (C.kind == FUND_BALANCE) & (C.name == GENERAL_FUND)
    is_driver = ((C.kind.isin(*FLOW_KINDS) & ~C.name.isin(TOTAL_RECEIPTS, TOTAL_DISBURSEMENTS))
                 | ((C.kind == BALANCE_SHEET) & (C.name == TRAN)))
    rows = ledger.where(is_driver | (is_balance & (C.fiscal_month == 12)))
    effects = (V.compare_to_last_quarter(rows, v).where(C.change.isNotNull())
               .groupBy("entity_id", "kind", "name")
               .agg(F.sum(F.when(C.kind == SPENDING, -C.change).otherwise(C.change)).alias("effect")))
    driver = F.when(~is_balance, F.struct("kind", "name", "effect"))
    entities = (effects.groupBy("entity_id")
                .agg(F.max(F.when(is_balance, C.effect)).alias("balance_revision"),
                     F.collect_list(driver).alias("drivers"),
                     F.coalesce(F.sum(F.when(~is_balance, C.effect)), F.lit(0.0)).alias("explained"))
                .where(C.balance_revision.isNotNull()))
    rest = F.struct(F.lit(UNEXPLAINED).alias("kind"), F.lit(UNEXPLAINED).alias("name"),
                    (C.balance_revision - C.explained).alias("effect"))
    return (entities.select("entity_id", "balance_revision",
                            F.explode(F.concat("drivers", F.array(rest))).alias("driver"))
            .select("entity_id", "driver.kind", "driver.name", F.round("driver.effect", 3).alias("effect"),
                    F.round("balance_revision", 3).alias("balance_revision")))
