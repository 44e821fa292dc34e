"""Alerts for quarterly reports that are overdue, kept current from filings that arrive as a stream.

Each micro-batch of filings is reduced to one row per report with its earliest and latest submission,
and stored under the batch's number.  All else follows from these rows: the clock is the latest
submission so far, so it moves on for every entity whichever one files, and the alerts are the reports
that were due by then without a filing in time.  What a batch changes in the alerts is logged under its
number too.  A batch that is repeated after a stop writes the same rows to the same places, so nothing
is lost or announced twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.calendar import quarter_end
from ..model import FILINGS_SCHEMA
from ..sources.filings import VINTAGE
from ..sources.store import read_or_empty

GRACE_DAYS = 60
ALERT = ("entity_id", "fiscal_year", "quarter", "due_at")
_REPORTS_SCHEMA = ("entity_id long, fiscal_year int, quarter int, first_at timestamp_ntz, last_at timestamp_ntz, "
                   "batch long")


def reports(filings: DataFrame) -> DataFrame:
    """One row per report with its filings' earliest (``first_at``) and latest submission (``last_at``)."""
    return filings.groupBy(*VINTAGE).agg(F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"))


def overdue_reports(seen: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Alerts that follow from ``seen`` (as of :func:`reports`; a report may have several rows).

    An entity owes every quarter's report from its earliest filed one on.  An alert stands for each that was
    due, ``grace_days`` after the quarter's end, by the latest submission of all, and had not been filed by
    then.  ``withdrawn_at`` is when it was filed after all.
    """
    seen = seen.groupBy(*VINTAGE).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    clock = seen.agg(F.max("last_at")).first()[0]
    if clock is None:
        return seen.select(*VINTAGE, F.col("first_at").alias("due_at"), F.col("first_at").alias("withdrawn_at")).limit(0)
    number = 4 * F.col("fiscal_year") + F.col("quarter") - 1
    # No quarter of a later fiscal year than the clock's can be due.
    owed = (seen.groupBy("entity_id").agg(F.min(number).alias("first"))
            .where(F.col("first") <= 4 * (clock.year + 1) + 3)
            .select("entity_id", F.explode(F.sequence("first", F.lit(4 * (clock.year + 1) + 3))).alias("number"))
            .select("entity_id", F.floor(F.col("number") / 4).cast("int").alias("fiscal_year"),
                    (F.col("number") % 4 + 1).cast("int").alias("quarter")))
    due = F.date_add(quarter_end("fiscal_year", "quarter"), grace_days).cast("timestamp_ntz")
    return (owed.withColumn("due_at", due).where(F.col("due_at") <= F.lit(clock).cast("timestamp_ntz"))
            .join(seen, list(VINTAGE), "left").where("first_at is null or first_at > due_at")
            .select(*ALERT, F.col("first_at").alias("withdrawn_at")))


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How the alerts differ: ``raised``, ``withdrawn``, ``corrected`` (another time) or ``removed``."""
    old = before.withColumnRenamed("withdrawn_at", "old").withColumn("was", F.lit(True))
    new = after.withColumn("is", F.lit(True))
    change = (F.when(F.col("is").isNull(), "removed").when(F.col("was").isNull(), "raised")
              .when(F.col("old").isNull(), "withdrawn").otherwise("corrected"))
    return (old.join(new, list(ALERT), "full")
            .where("was is null or is is null or not (old <=> withdrawn_at)")
            .select(*ALERT, "withdrawn_at", change.alias("change")))


def watch_reports(spark: SparkSession, source: str, work: str, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Read the filings that arrived under ``source`` since the last call and return the alerts that stand.

    ``work`` keeps the stream's checkpoint, the reports seen (``reports``) and the log of changes
    (``changes``, by batch).  Filings may arrive in any order, late or repeatedly: the alerts depend only on
    the filings read.
    """
    seen_path, log_path = os.path.join(work, "reports"), os.path.join(work, "changes")

    def take(filings: DataFrame, batch: int) -> None:
        reports(filings).write.mode("overwrite").parquet(f"{seen_path}/batch={batch}")
        seen = read_or_empty(filings.sparkSession, seen_path, _REPORTS_SCHEMA)
        before, after = (overdue_reports(seen.where(F.col("batch") < end), grace_days) for end in (batch, batch + 1))
        alert_changes(before, after).write.mode("overwrite").parquet(f"{log_path}/batch={batch}")

    (spark.readStream.schema(FILINGS_SCHEMA).parquet(source).writeStream.foreachBatch(take)
     .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start()
     .awaitTermination())
    return overdue_reports(read_or_empty(spark, seen_path, _REPORTS_SCHEMA), grace_days)
