"""One row per entity summarising a quarter's report."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..model import GENERAL_FUND, REVENUE, SPENDING, AsOf


def scorecard(present: DataFrame, growth: DataFrame, balances: DataFrame,
              revisions: tuple[DataFrame, DataFrame] | None, tran: DataFrame,
              v: AsOf) -> DataFrame:
    """Join the quarter's summary figures per entity; any missing part stays NULL.

    ``present``: entities with the as-of report; ``growth``: quarter totals
    against last year; ``balances``: end-of-quarter balances by year;
    ``revisions``: the end-of-quarter and year-end General Fund revisions, or
    None in a Q1, where they are not defined; ``tran``: borrowing per year.
    Every input is already one row per entity (and year), so the joins are
    between small aggregated tables.
    """
    kind = F.col("kind")
    g = growth.groupBy("entity_id").agg(
        F.max(F.when(kind == REVENUE, F.col("growth_pct"))).alias("revenue_growth_pct"),
        F.max(F.when(kind == SPENDING, F.col("growth_pct"))).alias("spending_growth_pct"))
    b = (balances.where(F.col("fiscal_year") == v.year)
         .select("entity_id", F.col("general_fund").alias("general_fund_eoq")))
    t = (tran.where(F.col("fiscal_year") == v.year - 1)
         .select("entity_id", F.col("borrowed").alias("tran_borrowed_last_year")))
    out = (present.distinct().join(g, "entity_id", "left").join(b, "entity_id", "left")
           .join(t, "entity_id", "left"))
    if revisions is None:
        out = (out.withColumn("gf_vs_last_projection", F.lit(None).cast("double"))
               .withColumn("gf_eoy_revision", F.lit(None).cast("double")))
    else:
        eoq, eoy = (r.where(F.col("name") == GENERAL_FUND).select("entity_id", F.col("change"))
                    for r in revisions)
        out = (out.join(eoq.withColumnRenamed("change", "gf_vs_last_projection"), "entity_id",
                        "left")
               .join(eoy.withColumnRenamed("change", "gf_eoy_revision"), "entity_id", "left"))
    return out.select("entity_id", "revenue_growth_pct", "spending_growth_pct",
                      "general_fund_eoq", "gf_vs_last_projection", "gf_eoy_revision",
                      "tran_borrowed_last_year")
