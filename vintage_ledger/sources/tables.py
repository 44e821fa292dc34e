"""Reading the source tables with declared schemas.

Every table is read with the schema declared in :mod:`vintage_ledger.model`,
never inferred, so that a file with a drifted column type fails at scan time
instead of silently changing results.  Reads are lazy: Catalyst prunes the
columns and pushes the filters of whatever query uses them into the Parquet
scan.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from ..model import STATEMENT_TABLES, TABLE_SCHEMAS

# Sorting this many statement rows takes about 60 MB.
ROWS_PER_TASK = 250_000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its declared schema.

    ``fmt`` may be ``parquet`` (the default) or ``csv`` for headed CSV files
    named ``<name>.csv``; both use the declared schema.  CSV is read with
    quoted fields allowed to span lines (filing notes hold newlines), which
    keeps each CSV file in one task: Parquet is the format for large inputs.
    """
    schema = TABLE_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    if fmt == "csv":
        path = os.path.join(data_dir, f"{name}.csv")
        return (spark.read.schema(schema).option("header", True).option("multiLine", True)
                .option("mode", "FAILFAST").option("nanValue", "NaN").csv(path))
    raise ValueError(f"unsupported format {fmt!r}")


@lru_cache(maxsize=64)
def _parquet_rows(spark: SparkSession, data_dir: str, name: str) -> int:
    """Rows of a table by its file footers; it only sizes tasks, so a later change does no harm."""
    return read_table(spark, data_dir, name).count()


@dataclass(frozen=True)
class CashTables:
    """The source tables of one data folder, read lazily on demand."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.fmt)

    @property
    def filings(self) -> DataFrame:
        return self.table("filings")

    @property
    def entities(self) -> DataFrame:
        return self.table("entities")

    @property
    def accrual_balances(self) -> DataFrame:
        return self.table("accrual_balances")

    @property
    def line_catalog(self) -> DataFrame:
        return self.table("line_catalog")

    def statement(self, table: str) -> DataFrame:
        if table not in STATEMENT_TABLES:
            raise ValueError(f"unknown statement table {table!r}")
        return self.table(table)

    def statement_tasks(self, table: str) -> int | None:
        """Into how many tasks to deal a large statement table, by its rows; None leaves it to Spark.

        Adaptive execution merges tasks until their compressed rows reach a size in bytes.  Those of
        a narrow statement of mostly equal amounts would by then take many times that in memory.
        A table of a few such tasks is small enough for one.
        """
        count = _parquet_rows(self.spark, self.data_dir, table) if self.fmt == "parquet" else 0
        if count <= 8 * ROWS_PER_TASK:
            return None
        return max(math.ceil(count / ROWS_PER_TASK), self.spark.sparkContext.defaultParallelism)

    def statements(self, tables=STATEMENT_TABLES) -> dict[str, DataFrame]:
        return {t: self.statement(t) for t in tables}
