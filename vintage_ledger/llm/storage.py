"""Cutting lineage in the cluster's shared folder, broadcasts behind a size check, small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import shared_dir

BROADCAST_ROWS = 100_000
BATCH_BYTES = 4_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def durable(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared checkpoint folder.

    Later steps then survive the loss of any executor without recomputing what led
    here.  Spark removes the files when the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return frame.checkpoint()


def broadcast_if_small(stored: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``most_rows``.

    A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(stored) if stored.limit(most_rows + 1).count() <= most_rows else stored


def by_batch(frame: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with batches of a few megabytes, or one longer row.

    Spark lets a batch grow to 64 MB, and an executor holds each several times over: in its
    own buffers, in Python's and in what is made of it there.  The limit is a setting of the
    session; unless the session has one of its own, it is lowered for good.
    """
    conf = frame.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return frame.mapInArrow(function, schema)
