"""The corpus pipeline: from raw documents to a clean training mixture.

``run(spark, path)`` reads ``<path>/documents.parquet`` and applies the stages in order.  Each stage's result is
written as Parquet to the shared checkpoint folder and read again, so a lost executor never repeats
an earlier stage.  All stages but the last return the columns of documents.

1. toxicity: documents that the classifier rejects go.
2. near duplicates: one document of each group stays; those that share 80% of their shingles are linked.
3. decontamination: documents that contain a benchmark item go.
4. secrets: credentials in texts are blanked; every document stays.
5. mixing: every document is repeated as often as brings languages to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import drop_contaminated
from encore.llm.mixing import labelled_texts, mix_sources
from encore.llm.near_duplicates import drop_near_duplicates
from encore.llm.secret_scan import redact_secrets
from encore.llm.tables import read_table
from encore.llm.toxicity import drop_toxic, learn_toxicity
from encore.sources.checkpoints import new_folder


def toxicity(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return drop_toxic(docs, learn_toxicity(docs, read_table(spark, path, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return drop_near_duplicates(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, path, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    mixed = mix_sources(docs, labelled_texts(docs, read_table(spark, path, "labels"), "lang"))
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("copies")


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("secrets", secrets), ("mixing", mixing)]


def run(spark: SparkSession, path: str) -> DataFrame:
    """The result of all stages over the documents in ``path``."""
    docs = read_table(spark, path, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, path).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
