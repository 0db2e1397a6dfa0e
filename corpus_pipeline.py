"""From raw documents to packed training sequences, in five stages that are each stored as Parquet."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dimforge.context import checkpoint_dir
from dimforge.llm import decontamination, languages, near_duplicates, packing, personal_data

#: Rows that go to a Python worker at once. Texts are long, and Spark's own 10,000 of them take much memory.
ROWS_AT_ONCE = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers in small batches, from this stage on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labels of the others teach."""
    in_small_batches(spark)
    return languages.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    in_small_batches(spark)
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark table."""
    in_small_batches(spark)
    return decontamination.keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with personal data masked in its text."""
    in_small_batches(spark)
    return personal_data.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; one row per piece."""
    in_small_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before it has stored.

    What the stages store stays in the checkpoint folder, below `corpus-` and a number of the run.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"

    def store(docs: DataFrame, numbered: tuple) -> DataFrame:
        number, (_, stage) = numbered
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        return spark.read.parquet(f"{folder}/{number}")

    return reduce(store, enumerate(STAGES), spark.read.parquet(f"{sf_dir}/documents.parquet"))
