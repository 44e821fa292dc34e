"""Rows that cannot enter the ledger as delivered, kept apart for inspection.

Reasons: ``duplicate`` (identical rows repeat), ``conflict`` (different rows
share a filing, or a filing and month), ``orphan`` (a statement row whose
filing is unknown), ``mismatch`` (a statement row whose entity or vintage
differs from its filing's) and ``bad_month`` (month outside 1-12).

Every check is an aggregation or a join on filing_id; nothing is grouped by
entity, so an entity with very many filings does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..model import STATEMENT_LINES, STATEMENT_TABLES

COLUMNS = ("table_name", "filing_id", "month", "reason", "copies")


def _problems(per_key: DataFrame, table: str, reasons: dict[str, Column]) -> DataFrame:
    """One row per key and reason whose count of ``copies`` is not NULL, in one pass."""
    found = F.array_compact(F.array(*[
        F.when(copies.isNotNull(), F.struct(F.lit(reason).alias("reason"), copies.cast("long").alias("copies")))
        for reason, copies in reasons.items()]))
    return (per_key.select("filing_id", F.col("month").cast("int").alias("month"), F.explode(found).alias("p"))
            .select(F.lit(table).alias("table_name"), "filing_id", "month", "p.reason", "p.copies"))


def _over(limit: int, count: str) -> Column:
    return F.when(F.col(count) > limit, F.col(count))


def filing_problems(filings: DataFrame) -> DataFrame:
    """Repeated and conflicting filings rows (month is NULL).

    Rows are told apart by a digest, so that long notes are not shuffled.
    """
    digest = F.sha2(F.to_json(F.struct(*filings.columns), {"ignoreNullFields": "false"}), 256)
    rows = filings.groupBy("filing_id", digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    per_filing = (rows.groupBy("filing_id")
                  .agg(F.count(F.lit(1)).alias("distinct_rows"),
                       F.max("n").alias("max_copies"))
                  .withColumn("month", F.lit(None).cast("int")))
    return _problems(per_filing, "filings", {"duplicate": _over(1, "max_copies"),
                                             "conflict": _over(1, "distinct_rows")})


def statement_problems(statement: DataFrame, table: str, filings: DataFrame) -> DataFrame:
    """The problems of one statement table.

    Identical rows are counted once in a first grouped pass (which also
    collapses the bulk of repeated deliveries before any shuffle); the
    per-(filing, month) checks and the joins to the filings run on that.
    """
    cols = ["filing_id", "entity_id", "fiscal_year", "quarter", "month",
            *STATEMENT_LINES[table]]
    rows = statement.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    known = filings.select("filing_id").distinct().withColumn("known", F.lit(True))
    matching = (filings.select("filing_id", "entity_id", "fiscal_year", "quarter").distinct()
                .withColumn("matches", F.lit(True)))
    checked = (rows.join(known, "filing_id", "left")
               .join(matching, ["filing_id", "entity_id", "fiscal_year", "quarter"], "left"))
    per_month = (checked.groupBy("filing_id", "month")
                 .agg(F.count(F.lit(1)).alias("distinct_rows"),
                      F.max("n").alias("max_copies"),
                      F.sum("n").alias("rows"),
                      F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("orphan_rows"),
                      F.sum(F.when(F.col("known") & F.col("matches").isNull(), F.col("n")))
                      .alias("mismatch_rows")))
    return _problems(per_month, table, {
        "duplicate": _over(1, "max_copies"), "conflict": _over(1, "distinct_rows"),
        "orphan": _over(0, "orphan_rows"), "mismatch": _over(0, "mismatch_rows"),
        "bad_month": F.when(~F.col("month").between(1, 12), F.col("rows"))})


def filing_quarantine(filings: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """All problems of the filings and the four statement tables."""
    out = filing_problems(filings)
    for table in STATEMENT_TABLES:
        out = out.unionByName(statement_problems(statements[table], table, filings))
    return out.select(*COLUMNS)
