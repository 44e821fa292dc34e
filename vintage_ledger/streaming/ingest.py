"""Keeping the stored ledger current from filings and statements that arrive as streams.

Two steps, both safe to stop and rerun at any point:

1. ``land_streams``: one Structured Streaming query per source table reads
   newly arrived Parquet files and appends them to a landing table with the
   file sink.  The sink's commit log and the query checkpoint make each
   arrival land exactly once, in any order, across stops and restarts.
   Statement rows whose filing has not arrived yet simply wait in landing.

2. ``refresh_ledger``: the landed files not yet folded into the ledger name
   the (fiscal_year, quarter) partitions they touch, through their own rows and
   through the filings their statement rows belong to.  Those partitions are
   rebuilt from everything landed so far with the ordinary ledger build (so
   repeated deliveries collapse, and a late filing replaces its vintage when
   it is later by submitted_at, then filing_id) and written with dynamic
   partition overwrite.  Only then are the files recorded as folded in; a
   refresh stopped halfway redoes the same partitions with the same result.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..model import STATEMENT_TABLES, TABLE_SCHEMAS
from ..plans.amendments import amendment_deltas
from ..sources.ledger import ledger_to_store, match_filings
from ..sources.store import read_ledger, read_or_empty, write_ledger

AMENDMENTS_SCHEMA = ("filing_id long, entity_id long, fiscal_year int, quarter int, previous_filing_id long, "
                     "receipts_change double, disbursements_change double, cells_changed long")
STREAMED_TABLES = ("filings", *STATEMENT_TABLES)
PARTITION = ("fiscal_year", "quarter")


def land_streams(spark: SparkSession, source_dir: str, landing_dir: str,
                 checkpoint_dir: str) -> None:
    """Append every newly arrived source file to its landing table, exactly once."""
    queries = []
    for table in STREAMED_TABLES:
        stream = (spark.readStream.schema(TABLE_SCHEMAS[table])
                  .parquet(os.path.join(source_dir, table)))
        queries.append(stream.writeStream.format("parquet")
                       .option("checkpointLocation", os.path.join(checkpoint_dir, table))
                       .trigger(availableNow=True)
                       .start(os.path.join(landing_dir, table)))
    for q in queries:
        q.awaitTermination()


def _landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame | None:
    try:
        df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(os.path.join(landing_dir, table))
    except AnalysisException:
        return None
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def _fresh_and_touched(spark: SparkSession, landed: dict[str, DataFrame], done_path: str):
    """Landed rows of files not yet folded in, and the (fiscal_year, quarter) pairs they touch."""
    done = read_or_empty(spark, done_path, "source_file string")
    fresh = {t: df.join(done, "source_file", "left_anti") for t, df in landed.items()
             if df is not None}
    own = F.struct(*PARTITION)
    touched = fresh["filings"].select(*PARTITION)
    reports = [fresh[t].select("filing_id", own.alias("own")) for t in STATEMENT_TABLES if t in fresh]
    if reports:
        # A filing's rows count once, and stay on the executors however small their files.
        reported = reduce(DataFrame.unionByName, reports).distinct()
        filings = landed["filings"].select("filing_id", own.alias("filed"))
        pairs = match_filings(reported, filings, "left").select(
            F.explode(F.array_compact(F.array("own", "filed"))).alias("pair"))
        touched = touched.unionByName(pairs.select("pair.*"))
    return fresh, touched.distinct()


def _mark_folded(fresh: dict[str, DataFrame], done_path: str) -> None:
    files = None
    for df in fresh.values():
        part = df.select("source_file").distinct()
        files = part if files is None else files.unionByName(part)
    files.write.mode("append").parquet(done_path)


def _refresh(spark: SparkSession, landing_dir: str, out: str,
             rebuild: Callable[[DataFrame, dict[str, DataFrame]], None]) -> int:
    """Rebuild the partitions of ``out`` touched by newly landed files; return how many.

    ``rebuild(filings, statements)`` writes the rows of the touched partitions,
    given the landed filings of those partitions and all landed statements.
    """
    done_path = out.rstrip("/") + "_folded_files"
    landed = {t: _landed(spark, landing_dir, t) for t in STREAMED_TABLES}
    if landed["filings"] is None:
        return 0
    fresh, touched = _fresh_and_touched(spark, landed, done_path)
    touched = touched.cache()
    count = touched.count()
    if count:
        statements = {t: landed[t].drop("source_file") for t in STATEMENT_TABLES
                      if landed[t] is not None}
        scope = (landed["filings"].drop("source_file")
                 .join(touched, ["fiscal_year", "quarter"], "left_semi"))
        rebuild(scope, statements)
    _mark_folded(fresh, done_path)
    touched.unpersist()
    return count


def refresh_ledger(spark: SparkSession, landing_dir: str, ledger_path: str,
                   catalog: DataFrame) -> int:
    """Rebuild the ledger partitions touched by newly landed files; return how many."""
    def rebuild(filings, statements):
        if statements:
            write_ledger(ledger_to_store(filings, statements, catalog), ledger_path, gathered=True)

    return _refresh(spark, landing_dir, ledger_path, rebuild)


def refresh_amendments(spark: SparkSession, landing_dir: str, out: str) -> int:
    """Recompute the amendment deltas of the vintages touched by newly landed files.

    Deltas are stored partitioned by (fiscal_year, quarter); a filing that
    arrives out of order rewrites its vintage's partition, so the stored
    result always equals the batch result over everything landed.
    """
    def rebuild(filings, statements):
        # Rows of a partition meet in few tasks, so that it gets few files.
        (amendment_deltas(filings, statements).hint("rebalance", "fiscal_year", "quarter")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fiscal_year", "quarter").parquet(out))

    return _refresh(spark, landing_dir, out, rebuild)


def filing_stream_amendments(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Land whatever has arrived under ``source_dir`` and bring the amendment deltas up to date."""
    landing = os.path.join(work, "landing")
    land_streams(spark, source_dir, landing, os.path.join(work, "checkpoints"))
    out = os.path.join(work, "amendments")
    refresh_amendments(spark, landing, out)
    return read_or_empty(spark, out, AMENDMENTS_SCHEMA)


def filing_stream_ingest(spark: SparkSession, source_dir: str, work: str,
                         catalog: DataFrame) -> DataFrame:
    """Land whatever has arrived under ``source_dir`` and bring the stored ledger up to date.

    ``work`` holds the landing tables, the stream checkpoints and the ledger.
    Returns the stored ledger.
    """
    landing = os.path.join(work, "landing")
    land_streams(spark, source_dir, landing, os.path.join(work, "checkpoints"))
    ledger_path = os.path.join(work, "ledger")
    refresh_ledger(spark, landing, ledger_path, catalog)
    return read_ledger(spark, ledger_path)
