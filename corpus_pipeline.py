"""Turn raw documents into a training mix.

Each stage reads what the one before it wrote and applies one operator to all
of it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm import decontamination, mixing, quality_rules, secrets, simhash
from thinfile.session import ensure_checkpoint_dir
from thinfile.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a verbatim passage of the benchmark."""
    found = decontamination.match_benchmark(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("hit_spans") == 0).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def take_source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the weighted source mix, with the number of copies to train on."""
    return mixing.mix(docs).where("copies > 0")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("source mix", take_source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table of its own in
    the checkpoint folder, so a failed stage can start again from the last one."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
