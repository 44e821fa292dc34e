"""From raw documents to a training mix: the stages in order, each over what the last one kept.

``run(spark, folder)`` reads ``documents.parquet`` from the folder, with ``labels.parquet`` and
``benchmark.parquet`` beside it, stores every stage's result and returns the last one's.

Documents without text pass every stage; those without an id are never dropped, but their credentials are replaced.
Of repeated rows one stays.  Empty tables give an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage_ledger.llm.contamination import benchmark_leaks
from vintage_ledger.llm.mixing import mix_sources
from vintage_ledger.llm.near_duplicates import near_duplicates
from vintage_ledger.llm.secrets import find_secrets, redact
from vintage_ledger.llm.storage import broadcast_if_small, durable
from vintage_ledger.llm.toxicity import score_toxicity
from vintage_ledger.sources.store import remove_own_folder, shared_dir
from vintage_ledger.sources.tables import table_path


#: Hundredths of their shingles that two documents share at least to count as copies.
COPY_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among ``rejected``; those without an id stay."""
    ids = durable(rejected.select(F.col("doc_id").alias("_rejected")).distinct())
    return docs.join(broadcast_if_small(ids), F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents predicted to be toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _without(docs, score_toxicity(docs, labels).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    groups = durable(near_duplicates(docs, percent=COPY_PERCENT))
    single = _without(docs, groups.where("not kept"))
    repeated = durable(groups.where("kept and doc_id is not null").groupBy("doc_id").count()
                       .where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return single
    return _without(single, repeated).union(
        single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = redact(docs, find_secrets(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each result is stored and read again.

    A stage's files are removed once the next one's are complete.  The last one's stay, as the result reads them.
    """
    folder = os.path.join(shared_dir(spark), "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_own_folder(spark, f"{folder}/{number - 1}")
    return docs
