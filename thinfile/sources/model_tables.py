"""Fitted models stored as ordinary tables with a content version.

The version is the first 12 hex digits of the SHA-256 of the table's
content: every row is serialised to JSON and hashed, and the sorted row
digests are hashed again, so the version depends on the rows and not on
their order or file layout. Model tables are small (a node per row), so
the final digest runs over one short list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_DIGITS = 12


def content_version(df: DataFrame) -> str:
    digests = df.select(F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(df.columns)])), 256).alias("d"))
    row = digests.agg(F.sha2(F.concat_ws("", F.array_sort(F.collect_list("d"))), 256).alias("v")).first()
    return row["v"][:VERSION_DIGITS]


def save_model_table(df: DataFrame, path: str) -> str:
    version = content_version(df)
    df.withColumn("_version", F.lit(version)).write.mode("overwrite").parquet(path)
    return version


def load_model_table(spark: SparkSession, path: str) -> tuple[DataFrame, str | None]:
    raw = spark.read.parquet(path)
    v = raw.select("_version").distinct().collect()
    return raw.drop("_version"), (v[0]["_version"] if v else None)
