"""The ledger as it stood at a past moment, and what changed since.

A filing enters the ledger as known at a moment when it was submitted by
then.  Comparing that ledger with today's needs, per vintage, two choices of
filing: the latest submitted by the moment and the latest overall.  Both come
from one grouped aggregate over the filings, and the statement rows of both
chosen filings are read in a single pass, tagged with the side they belong
to, so the comparison is one scan, one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..model import LEDGER_KEY
from .filings import VINTAGE, submitted_by
from .ledger import build_ledger

DEFAULT_KNOWN_AT = "2025-01-01 00:00:00"


def chosen_then_and_now(filings: DataFrame, known_at) -> DataFrame:
    """Filings chosen at ``known_at`` (side 'old') and today ('new'), where the two differ."""
    latest = F.max(F.struct("submitted_at", "filing_id"))
    then = F.max(F.when(submitted_by(known_at), F.struct("submitted_at", "filing_id")))
    per_vintage = filings.groupBy(*VINTAGE).agg(latest.alias("new"), then.alias("old"))
    sides = F.array_compact(F.array(
        F.struct(F.col("new.filing_id").alias("filing_id"), F.lit("new").alias("side")),
        F.when(F.col("old").isNotNull(),
               F.struct(F.col("old.filing_id").alias("filing_id"), F.lit("old").alias("side")))))
    # A vintage that still uses the same filing has the same rows on both sides.
    moved = per_vintage.where(~F.col("old.filing_id").eqNullSafe(F.col("new.filing_id")))
    return (moved.select(*VINTAGE, F.explode(sides).alias("s"))
            .select(F.col("s.filing_id").alias("filing_id"), *VINTAGE,
                    F.col("s.side").alias("side")))


def ledger_changes(filings: DataFrame, statements: dict[str, DataFrame], catalog: DataFrame,
                   known_at) -> DataFrame:
    """Ledger rows added, removed or changed between ``known_at`` and now.

    NULL against a value counts as a change; NULL against NULL does not.
    """
    both = build_ledger(filings, statements, catalog,
                        chosen=chosen_then_and_now(filings, known_at), carry=("side",))
    is_old = F.col("side") == "old"
    g = (both.groupBy(*LEDGER_KEY)
         .agg(F.max(F.when(is_old, F.col("amount"))).alias("old_amount"),
              F.max(F.when(~is_old, F.col("amount"))).alias("new_amount"),
              F.count(F.when(is_old, 1)).alias("n_old"),
              F.count(F.when(~is_old, 1)).alias("n_new")))
    change = (F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
              .when(~F.col("old_amount").eqNullSafe(F.col("new_amount")), "changed"))
    return (g.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .select(*LEDGER_KEY, "change_type", "old_amount", "new_amount"))
