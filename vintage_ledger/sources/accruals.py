"""Audited accrual balances: one figure per entity and fiscal year."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def accrual_balance_load(accruals: DataFrame) -> DataFrame:
    """The latest restatement of each (entity_id, fiscal_year).

    The row with the latest ``audited_at`` wins; among rows sharing it the
    larger balance wins, NULL counting as smallest (the struct ordering puts
    NULL first).  ``restated`` is true when the year was audited more than
    once.  Repeated identical rows do not matter to either aggregate.
    """
    latest = F.max(F.struct("audited_at", "accrual_balance")).alias("latest")
    return (accruals.groupBy("entity_id", "fiscal_year")
            .agg(latest, F.min("audited_at").alias("first_at"))
            .select("entity_id", "fiscal_year",
                    F.col("latest.accrual_balance").alias("accrual_balance"),
                    F.col("latest.audited_at").alias("audited_at"),
                    (F.col("first_at") < F.col("latest.audited_at")).alias("restated")))
