"""Where stored tables live, and how the ledger is written and read back.

Stored outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``; a job never picks a machine-local folder on a
cluster.  Only a local session without that setting gets a fresh temporary
folder, set as its checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..model import LEDGER_COLUMNS, LEDGER_SCHEMA

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task with rows of more partitions sorts what is left.
OPEN_FILES = 20


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one only for a local session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="vintage-ledger-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable output folder for one input folder, under the shared folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "vintage_ledger", tag, *parts)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run created, on whatever file system holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_ledger(ledger: DataFrame, path: str, whole: bool = False, gathered: bool = False) -> None:
    """Store the ledger as Parquet partitioned by (fiscal_year, quarter).

    With ``whole``, the ledger replaces all that is stored at ``path``, so a
    quarter that left the source goes too.  Otherwise it replaces exactly the
    vintage partitions that it holds and leaves others alone.
    The rebalance hint clusters rows by vintage partition so each task writes
    few files, and lets adaptive execution split a partition that is larger
    than the advisory size across several tasks, so no task holds a whole
    quarter of a year and no sampling pass over the input is needed.  A ledger
    that is ``gathered`` comes clustered like that already.
    A task keeps the files of several partitions open, which spares it sorting its rows.
    """
    rows = ledger.select(*LEDGER_COLUMNS)
    if not gathered:
        rows = rows.hint("rebalance", "fiscal_year", "quarter")
    conf = ledger.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING, None)
    conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "static" if whole else "dynamic")
         .partitionBy("fiscal_year", "quarter")
         .parquet(path))
    finally:
        if before is None:
            conf.unset(OPEN_FILES_SETTING)
        else:
            conf.set(OPEN_FILES_SETTING, before)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A stored ledger with the ledger's column order; vintage filters prune partitions."""
    return read_or_empty(spark, path, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table, or one without rows where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
