"""Which filing each report vintage uses.

A vintage may have several filings (amendments, resubmissions); the ledger
uses the one with the latest ``submitted_at``, ties going to the larger
``filing_id``.  The choice is a single grouped ``max`` over a struct, so it
aggregates partially before the shuffle and a vintage with thousands of
resubmissions costs no more than one with a single filing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

VINTAGE = ("entity_id", "fiscal_year", "quarter")


def filing_keys(filings: DataFrame) -> DataFrame:
    """The identifying columns of the filings, identical repeated rows counted once."""
    return filings.select("filing_id", *VINTAGE, "submitted_at").dropDuplicates()


def chosen_filings(filings: DataFrame) -> DataFrame:
    """One row per vintage with at least one filing: the filing the ledger uses.

    Columns: filing_id, entity_id, fiscal_year, quarter, submitted_at.
    Repeated deliveries of a filing do not change the choice, so no
    deduplication pass is needed before the grouped max.
    """
    latest = F.max(F.struct("submitted_at", "filing_id")).alias("latest")
    return (filings.groupBy(*VINTAGE).agg(latest)
            .select(F.col("latest.filing_id").alias("filing_id"), *VINTAGE,
                    F.col("latest.submitted_at").alias("submitted_at")))


def vintage_filing_choice(filings: DataFrame) -> DataFrame:
    """Per vintage: the chosen filing, the number of distinct filings, and arrival times.

    Two aggregation levels: per (vintage, filing) to collapse repeated rows,
    then per vintage.  Both aggregate partially before shuffling.
    """
    per_filing = (filings.groupBy(*VINTAGE, "filing_id")
                  .agg(F.max("submitted_at").alias("submitted_at"),
                       F.min("submitted_at").alias("first_at")))
    return (per_filing.groupBy(*VINTAGE)
            .agg(F.max(F.struct("submitted_at", "filing_id")).alias("latest"),
                 F.count(F.lit(1)).alias("filing_count"),
                 F.min("first_at").alias("first_submitted_at"))
            .select(*VINTAGE,
                    F.col("latest.filing_id").alias("chosen_filing_id"),
                    "filing_count", "first_submitted_at",
                    F.col("latest.submitted_at").alias("chosen_submitted_at")))


def submitted_by(known_at) -> Column:
    """Predicate on filings: submitted no later than ``known_at``."""
    return F.col("submitted_at") <= F.lit(known_at).cast("timestamp_ntz")


def rank_within_vintage(filings: DataFrame) -> DataFrame:
    """Each distinct filing with its rank 1, 2, ... in its vintage by (submitted_at, filing_id).

    A window per vintage would put a vintage with very many resubmissions in
    one task.  Instead each vintage is cut into slices by submission date:
    filings are numbered within their (vintage, date) slice, and the slice
    sizes, at most one row per vintage and date, give each slice its offset.
    The slices are defined by values, so a recomputed task numbers the same
    rows the same way.
    Columns: filing_id, entity_id, fiscal_year, quarter, submitted_at, filing_rank and
    filing_count (the vintage's filings, so the one with that rank is the latest).
    """
    keyed = filing_keys(filings).withColumn("slice", F.to_date("submitted_at"))
    local = F.row_number().over(Window.partitionBy(*VINTAGE, "slice")
                                .orderBy("submitted_at", "filing_id"))
    sizes = keyed.groupBy(*VINTAGE, "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*VINTAGE).orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*VINTAGE, "slice",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                           F.sum("n").over(Window.partitionBy(*VINTAGE)).alias("filing_count"))
    return (keyed.withColumn("local_rank", local).join(offsets, [*VINTAGE, "slice"])
            .select("filing_id", *VINTAGE, "submitted_at",
                    (F.col("local_rank") + F.col("offset")).cast("int").alias("filing_rank"), "filing_count"))


def previous_filing(ranked: DataFrame) -> DataFrame:
    """For every filing after its vintage's first: the filing ranked just before it."""
    prior = ranked.select(*VINTAGE, (F.col("filing_rank") + 1).alias("filing_rank"),
                          F.col("filing_id").alias("previous_filing_id"))
    return ranked.join(prior, [*VINTAGE, "filing_rank"])
