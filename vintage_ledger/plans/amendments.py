"""What each amended or resubmitted filing changed against the previous one.

A vintage's distinct filings are ordered by (submitted_at, filing_id); every
filing after the first is compared with the one before it.  Each statement
row takes part in at most two comparisons: as the current side of its own
filing's comparison and as the previous side of the next filing's.  A small
mapping (filing_id -> comparison, role), at most two rows per filing, is
joined to the rows of each statement, so vintages with one filing drop out
first, and one aggregation lines the two sides up month by month.  No pair of
filings other than neighbours is ever formed.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, functions as F

from ..model import STATEMENT_LINES
from ..sources.filings import VINTAGE, previous_filing, rank_within_vintage
from ..sources.ledger import match_filings

RECEIPTS_TOTAL = "total_cash_receipts"
DISBURSEMENTS_TOTAL = "total_disbursements"


def previous_filings(filings: DataFrame) -> DataFrame:
    """filing_id, vintage and previous_filing_id for every filing that is not its vintage's first.

    Filings are ranked within their vintage without a per-vintage window, so
    a vintage resubmitted very often is spread over several tasks.
    """
    return (previous_filing(rank_within_vintage(filings))
            .select("filing_id", *VINTAGE, "previous_filing_id"))


def _roles(pairs: DataFrame) -> DataFrame:
    current = pairs.select("filing_id", F.col("filing_id").alias("pair"),
                           F.lit(True).alias("is_current"))
    previous = pairs.select(F.col("previous_filing_id").alias("filing_id"),
                            F.col("filing_id").alias("pair"), F.lit(False).alias("is_current"))
    return current.unionByName(previous)


def _table_changes(statement: DataFrame, table: str, roles: DataFrame) -> DataFrame:
    """Per comparison, how many cells of one statement differ and how its total moved.

    Only rows of compared filings are kept, then the two sides of each month meet in one row.
    Repeated identical rows do not change the maxima.
    """
    def side(line: str, current: bool) -> Column:
        value = F.nanvl(F.col(line), F.lit(None).cast("double"))
        return F.max(F.when(F.col("is_current") == current, value))

    lines = STATEMENT_LINES[table]
    months = (match_filings(statement, roles).groupBy("pair", "month")
              .agg(*[side(line, current).alias(f"{line}_{current}") for line in lines for current in (True, False)]))
    differ = [(~F.col(f"{line}_True").eqNullSafe(F.col(f"{line}_False"))).cast("long") for line in lines]

    def change(line: str) -> Column:
        if line not in lines:
            return F.lit(0.0)
        now, before = (F.coalesce(F.sum(f"{line}_{current}"), F.lit(0.0)) for current in (True, False))
        return now - before

    return months.groupBy(F.col("pair").alias("filing_id")).agg(
        change(RECEIPTS_TOTAL).alias("receipts_change"), change(DISBURSEMENTS_TOTAL).alias("disbursements_change"),
        F.sum(reduce(add, differ)).alias("cells_changed"))


def amendment_deltas(filings: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """Per filing after the first of its vintage: the previous filing, the change of its
    total receipts and disbursements and the number of statement cells that differ."""
    pairs = previous_filings(filings)
    roles = _roles(pairs)
    changes = reduce(DataFrame.unionByName, [_table_changes(df, table, roles) for table, df in statements.items()])
    figures = ("receipts_change", "disbursements_change", "cells_changed")
    per_pair = changes.groupBy("filing_id").agg(*[F.sum(x).alias(x) for x in figures])
    return pairs.join(per_pair, "filing_id", "left").fillna(0, list(figures)).select(
        "filing_id", *VINTAGE, "previous_filing_id", *figures)
