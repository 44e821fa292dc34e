"""Merging newly arrived filings into a stored ledger.

The stored ledger lives in two Parquet tables partitioned by
(fiscal_year, quarter): the ledger rows with the ``filing_id`` each vintage came
from, and a vintage index with the chosen filing and its ``submitted_at``.

A batch replaces a vintage only when its latest filing is later, by
(submitted_at, filing_id), than the stored one, and adds vintages the ledger
lacks.  Only the (fiscal_year, quarter) partitions holding a replaced or new
vintage are rewritten, with dynamic partition overwrite; inside them every
other vintage is carried over unchanged, so a vintage never mixes rows of two
filings.  The merged partitions are first written as a staging table in the
ledger's own folder and read back, which cuts their lineage from the files
being replaced.  A staged merge is marked when it is whole, and again when it is
in place: a run that stops in between is finished by the next one, before it
looks at its own batch.  Applying the same batch twice, or an older
filing afterwards, selects no vintage and changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..model import LEDGER_COLUMNS, LEDGER_SCHEMA
from .filings import VINTAGE, chosen_filings
from .ledger import build_ledger
from .store import remove_own_folder

LEDGER_WITH_FILING = T.StructType(
    LEDGER_SCHEMA.fields + [T.StructField("filing_id", T.LongType())])
INDEX_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()), T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()), T.StructField("filing_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])
LEDGER_WITH_FILING_COLUMNS = (*LEDGER_COLUMNS, "filing_id")
INDEX_COLUMNS = (*VINTAGE, "filing_id", "submitted_at")


def ledger_rows_path(path: str) -> str:
    return os.path.join(path, "rows")


def vintage_index_path(path: str) -> str:
    return os.path.join(path, "vintages")


def _write_partitions(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", "fiscal_year", "quarter").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("fiscal_year", "quarter").parquet(path))


def read_stored_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger rows with their filing_id."""
    return (spark.read.schema(LEDGER_WITH_FILING).parquet(ledger_rows_path(path))
            .select(*LEDGER_WITH_FILING_COLUMNS))


def read_vintage_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(vintage_index_path(path)).select(*INDEX_COLUMNS)


def store_ledger(filings: DataFrame, statements: dict[str, DataFrame], catalog: DataFrame,
                 path: str) -> None:
    """Build and store a ledger with its vintage index at ``path``."""
    chosen = chosen_filings(filings)
    rows = build_ledger(filings, statements, catalog, chosen=chosen, with_filing_id=True)
    _write_partitions(rows.select(*LEDGER_WITH_FILING_COLUMNS), ledger_rows_path(path))
    _write_partitions(chosen.select(*INDEX_COLUMNS), vintage_index_path(path))


def later_vintages(batch_filings: DataFrame, index: DataFrame) -> DataFrame:
    """The batch's chosen filing of every vintage it brings later than the stored one."""
    batch = chosen_filings(batch_filings)
    stored = index.select(*VINTAGE, F.struct("submitted_at", "filing_id").alias("stored"))
    return (batch.join(stored, list(VINTAGE), "left")
            .where(F.col("stored").isNull()
                   | (F.struct("submitted_at", "filing_id") > F.col("stored")))
            .select(*INDEX_COLUMNS))


_WHOLE, _IN_PLACE = "_whole", "_in_place"


def _file_system(spark: SparkSession, folder: str):
    """Hadoop's path class and the file system of ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _mark(spark: SparkSession, staging: str, name: str) -> None:
    path, files = _file_system(spark, staging)
    files.create(path(os.path.join(staging, name)), True).close()


def put_in_place(spark: SparkSession, path: str, staging: str) -> None:
    """Write the staged partitions over the stored ones; doing it again changes nothing."""
    _write_partitions(read_stored_ledger(spark, staging), ledger_rows_path(path))
    _write_partitions(read_vintage_index(spark, staging), vintage_index_path(path))
    _mark(spark, staging, _IN_PLACE)


def finish_stopped_merges(spark: SparkSession, path: str) -> int:
    """Put merges in place that an earlier run staged whole before it stopped."""
    hadoop_path, files = _file_system(spark, path)
    found = files.globStatus(hadoop_path(os.path.join(path, "staging", "*", _WHOLE))) or []
    folders = sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in found)
    stopped = [f for _, f in folders if not files.exists(hadoop_path(os.path.join(f, _IN_PLACE)))]
    for staging in stopped:
        put_in_place(spark, path, staging)
    return len(stopped)


def upsert_ledger(spark: SparkSession, path: str, batch_filings: DataFrame,
                  batch_statements: dict[str, DataFrame], catalog: DataFrame) -> int:
    """Merge a batch into the stored ledger at ``path`` in place; return the vintages replaced."""
    finish_stopped_merges(spark, path)
    index = read_vintage_index(spark, path)
    winners = later_vintages(batch_filings, index).cache()
    replaced = winners.count()
    if replaced == 0:
        winners.unpersist()
        return 0
    touched = winners.select("fiscal_year", "quarter").distinct()
    new_rows = build_ledger(batch_filings, batch_statements, catalog,
                            chosen=winners.select("filing_id", *VINTAGE), with_filing_id=True)
    kept_rows = (read_stored_ledger(spark, path)
                 .join(touched, ["fiscal_year", "quarter"], "left_semi")
                 .join(winners.select(*VINTAGE), list(VINTAGE), "left_anti"))
    merged = kept_rows.unionByName(new_rows.select(*LEDGER_WITH_FILING_COLUMNS))
    kept_index = (index.join(touched, ["fiscal_year", "quarter"], "left_semi")
                  .join(winners.select(*VINTAGE), list(VINTAGE), "left_anti"))
    merged_index = kept_index.unionByName(winners)
    staging = os.path.join(path, "staging", uuid.uuid4().hex)
    _write_partitions(merged, ledger_rows_path(staging))
    _write_partitions(merged_index, vintage_index_path(staging))
    _mark(spark, staging, _WHOLE)
    winners.unpersist()
    put_in_place(spark, path, staging)
    remove_own_folder(spark, staging)
    return replaced
