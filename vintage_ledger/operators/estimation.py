"""Estimating the audited accrual balance from the year-end cash balance.

Per entity, the audited modified-accrual General Fund balance is regressed on
the June General Fund cash balance of the final report, over past years only,
and the fit gives this year's estimate with the textbook least-squares
prediction band::

    a + b*x  +/-  k * s * sqrt(1 + 1/n + (x - mean_x)^2 / Sxx)
    s^2 = max(Syy - b^2 * Sxx, 0) / (n - 2)

The fit uses Spark's ``regr_*`` aggregates evaluated as window functions
partitioned by entity, so the fitted terms are attached to every row of the
entity without a separate aggregate and join.  An entity's partition holds one
row per fiscal year, so its size is bounded by the fiscal-year span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import C
from ..model import FUND_BALANCE, GENERAL_FUND

def year_end_cash(ledger: DataFrame, last_year: int | None = None) -> DataFrame:
    """June General Fund balance of every final (Q4) report.

    Columns: entity_id, fiscal_year, cash_balance.
    """
    cond = ((C.kind == FUND_BALANCE) & (C.name == GENERAL_FUND)
            & (C.quarter == 4) & (C.fiscal_month == 12))
    if last_year is not None:
        cond = cond & (C.fiscal_year <= last_year)
    return ledger.where(cond).select("entity_id", "fiscal_year",
                                     C.amount.alias("cash_balance"))

def _band(cash: Column, n: Column, slope: Column, intercept: Column, mean_x: Column,
          sxx: Column, syy: Column, k: float) -> tuple[Column, Column, Column]:
    fitted = (n >= 2) & (sxx != 0)
    estimate = F.when(fitted, intercept + slope * cash)
    s2 = F.try_divide(F.greatest(syy - slope * slope * sxx, F.lit(0.0)), n - 2)
    half = (F.lit(float(k)) * F.sqrt(s2)
            * F.sqrt(1 + F.try_divide(F.lit(1.0), n)
                     + F.try_divide((cash - mean_x) * (cash - mean_x), sxx)))
    banded = fitted & (n >= 3)
    return estimate, F.when(banded, estimate - half), F.when(banded, estimate + half)

def _with_audits(cash: DataFrame, accruals: DataFrame) -> DataFrame:
    """Year-end cash rows with the accrual balance of the same entity and year, if there is one.

    Both sides are merged in sorted order.  Spark would judge the audits by their file size and
    broadcast them, although a ledger that serves many as-of years copies each to every later one.
    """
    return cash.join(accruals.select("entity_id", "fiscal_year", "accrual_balance").hint("merge"),
                     ["entity_id", "fiscal_year"], "left")

def _fit_terms(x: Column, y: Column, window) -> dict[str, Column]:
    return {
        "n": F.regr_count(y, x).over(window),
        "slope": F.regr_slope(y, x).over(window),
        "intercept": F.regr_intercept(y, x).over(window),
        "mean_x": F.regr_avgx(y, x).over(window),
        "sxx": F.regr_sxx(y, x).over(window),
        "syy": F.regr_syy(y, x).over(window),
    }

def cash_to_accrual_band(ledger: DataFrame, accruals: DataFrame, year: int,
                         k: float = 2.0) -> DataFrame:
    """Rows for every year up to ``year`` with the band fitted on years before ``year``.

    ``accruals`` is the output of ``accrual_balance_load``.  The as-of year's
    accrual balance is not yet known at its final report and is NULL.
    Columns: entity_id, fiscal_year, cash_balance, accrual_balance, estimate,
    lower_bound, upper_bound.
    """
    cash = year_end_cash(ledger, year)
    pairs = _with_audits(cash, accruals).withColumn(
        "accrual_balance", F.when(C.fiscal_year < year, C.accrual_balance))
    in_fit = C.fiscal_year < year
    x = F.when(in_fit, C.cash_balance)
    y = F.when(in_fit, C.accrual_balance)
    t = _fit_terms(x, y, Window.partitionBy("entity_id"))
    est, lo, hi = _band(C.cash_balance, t["n"], t["slope"], t["intercept"],
                        t["mean_x"], t["sxx"], t["syy"], k)
    return pairs.select("entity_id", "fiscal_year", "cash_balance", "accrual_balance",
                        est.alias("estimate"), lo.alias("lower_bound"), hi.alias("upper_bound"))

def cash_to_accrual_band_all_years(ledger: DataFrame, accruals: DataFrame,
                                   k: float = 2.0) -> DataFrame:
    """Backtest: every year's band fitted only on the years before it.

    An expanding window frame (all earlier fiscal years of the entity) gives
    each year exactly the fit the band would have had at that year's final
    report, in one pass.
    """
    cash = year_end_cash(ledger)
    pairs = _with_audits(cash, accruals)
    earlier = (Window.partitionBy("entity_id").orderBy("fiscal_year")
               .rangeBetween(Window.unboundedPreceding, -1))
    t = _fit_terms(C.cash_balance, C.accrual_balance, earlier)
    est, lo, hi = _band(C.cash_balance, F.coalesce(t["n"], F.lit(0)), t["slope"],
                        t["intercept"], t["mean_x"], t["sxx"], t["syy"], k)
    audited = C.accrual_balance
    inside = F.when(lo.isNotNull() & hi.isNotNull() & audited.isNotNull(),
                    (lo <= audited) & (audited <= hi))
    return pairs.select("entity_id", "fiscal_year", "cash_balance",
                        est.alias("estimate"), lo.alias("lower_bound"), hi.alias("upper_bound"),
                        audited.alias("audited_balance"), inside.alias("inside_band"))

def fund_balance_revisions(band: DataFrame, year: int) -> DataFrame:
    """Per entity: this year's cash balance and band, last year's cash and accrual pair,
    and the first and last year with a complete (cash, accrual) pair.

    ``band`` is ``cash_to_accrual_band`` at ``year``.
    """
    complete = C.cash_balance.isNotNull() & C.accrual_balance.isNotNull()
    this, last = C.fiscal_year == year, C.fiscal_year == year - 1
    return (band.groupBy("entity_id")
            .agg(F.min(F.when(complete, C.fiscal_year)).alias("first_year"),
                 F.max(F.when(complete, C.fiscal_year)).alias("last_year"),
                 F.max(F.when(this, C.cash_balance)).alias("cash_balance"),
                 F.max(F.when(this, C.lower_bound)).alias("lower_bound"),
                 F.max(F.when(this, C.upper_bound)).alias("upper_bound"),
                 F.max(F.when(last, C.cash_balance)).alias("prior_cash_balance"),
                 F.max(F.when(last, C.accrual_balance)).alias("prior_accrual_balance"),
                 F.count(F.when(this, 1)).alias("this_year_rows"))
            .where(C.this_year_rows > 0)
            .drop("this_year_rows"))
