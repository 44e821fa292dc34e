"""Properties that hold for any input: partitioning, other entities and row order
do not change results, and the revision columns add up."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from vintage_ledger import jobs
from vintage_ledger.model import AsOf, MONTH_SUFFIXES
from vintage_ledger.operators import vintages as V
from vintage_ledger.plans import general_fund as GF

KEY = ["entity_id", "name"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_change_annual_is_the_sum_of_the_months(spark, small):
    df = jobs.revenue_changes_since_last_quarter(spark, small).toPandas()
    months = df[[f"change_{m}" for m in MONTH_SUFFIXES]].fillna(0.0).sum(axis=1)
    assert ((months - df.change_annual).abs() < 1e-6).all()


def test_results_do_not_depend_on_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.annual_changes_in_spending(spark, small).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.annual_changes_in_spending(spark, small).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b, ["entity_id", "name", "fiscal_year"])


def test_an_entity_is_unaffected_by_other_entities(spark, small):
    ledger = jobs.source(spark, small).ledger(kinds=["Revenue"])
    one = ledger.select("entity_id").distinct().orderBy("entity_id").first().entity_id
    alone = GF.revenue_changes_since_last_quarter(ledger.where(F.col("entity_id") == one),
                                                  AsOf(2026, 2)).toPandas()
    together = (GF.revenue_changes_since_last_quarter(ledger, AsOf(2026, 2))
                .where(F.col("entity_id") == one).toPandas())
    assert len(alone) > 0
    assert_same_rows(alone, together, KEY)


def test_row_order_does_not_matter(spark, small):
    ledger = jobs.source(spark, small).ledger(kinds=["Revenue", "Spending"])
    shuffled = ledger.repartition(7).orderBy(F.rand(seed=3))
    a = V.actual_vs_projected_changes(ledger, AsOf(2026, 2)).toPandas()
    b = V.actual_vs_projected_changes(shuffled, AsOf(2026, 2)).toPandas()
    assert_same_rows(a, b, ["entity_id", "fiscal_year", "kind", "name"])


def test_revisions_telescope_from_first_to_final_report(spark, small):
    path = jobs.revision_path(spark, small).where(
        "kind = 'Revenue' AND q1_amount IS NOT NULL AND q2_amount IS NOT NULL "
        "AND q3_amount IS NOT NULL AND q4_amount IS NOT NULL").toPandas()
    steps = (path.q2_amount - path.q1_amount) + (path.q3_amount - path.q2_amount) \
        + (path.q4_amount - path.q3_amount)
    assert len(path) > 0 and ((steps - path.final_minus_first).abs() < 1e-6).all()


def test_eoy_error_parts_add_up(spark, small):
    df = jobs.historical_accuracy_of_eoy_projection(spark, small).toPandas()
    known = df[df.error.notna()]
    assert ((known.actual_higher + known.actual_lower - known.error).abs() < 1e-9).all()
    assert (df[df.error.isna()][["actual_higher", "actual_lower"]] == 0).all().all()
