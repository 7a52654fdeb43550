"""Exact, reproducible splits and class weights.

Rows are ordered within their class by a seeded hash of the key and cut
at exact positions. The rank comes from the skew-safe ranker, because the
majority class is by design a key holding most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import stable_hash
from thinfile.functions.ranking import row_ranks

DEFAULT_SEED = "split-v1"


def hash_ranks(df: DataFrame, key: str, label: str, seed: str = DEFAULT_SEED) -> DataFrame:
    """Adds ``_rank`` (0-based, within label, by seeded hash then key) and
    ``_n`` (class size)."""
    h = df.withColumn("_h", stable_hash(F.col(key), seed))
    return row_ranks(h, [label], ["_h", key]).drop("_h")


def stratified_split(df: DataFrame, key: str = "sk_id_curr", label: str = "target", fractions=(0.70, 0.15, 0.15), folds: int = 5, seed: str = DEFAULT_SEED) -> DataFrame:
    """``split`` train/validation/test with exact per-class counts and a
    class-balanced ``fold``."""
    r = hash_ranks(df, key, label, seed)
    c1 = F.floor(F.col("_n") * F.lit(fractions[0]))
    c2 = F.floor(F.col("_n") * F.lit(fractions[0] + fractions[1]))
    split = F.when(F.col("_rank") < c1, "train").when(F.col("_rank") < c2, "validation").otherwise("test")
    return r.withColumn("split", split).withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank", "_n")


def group_split(df: DataFrame, group: str = "account_id", label: str = "label", cuts=(0.6, 0.8), seed: str = DEFAULT_SEED) -> DataFrame:
    """Split whole groups: a group's label is the maximum of its rows'; groups
    are cut within each label at ``floor(0.6n)`` and ``floor(0.8n)``."""
    groups = df.groupBy(group).agg(F.max(label).alias("_glabel"))
    r = hash_ranks(groups, group, "_glabel", seed)
    c1 = F.floor(F.col("_n") * F.lit(cuts[0]))
    c2 = F.floor(F.col("_n") * F.lit(cuts[1]))
    split = F.when(F.col("_rank") < c1, "train").when(F.col("_rank") < c2, "validation").otherwise("test")
    g = r.select(group, split.alias("split"))
    return df.join(g, group, "left")


def split_overlaps(assigned: DataFrame, group: str = "account_id") -> DataFrame:
    """Pairwise count of groups found in two splits (all zero when sound)."""
    per = assigned.select(group, "split").distinct()
    pairs = [("train", "validation"), ("train", "test"), ("validation", "test")]
    out = None
    for a, b in pairs:
        x = per.where(F.col("split") == a).select(group).intersect(per.where(F.col("split") == b).select(group))
        part = x.agg(F.count(F.lit(1)).alias("overlap")).select(F.lit(a).alias("a"), F.lit(b).alias("b"), "overlap")
        out = part if out is None else out.unionByName(part)
    return out


def class_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """One row per class; the class counts are a handful of numbers, read
    once and applied as literals."""
    counts = {r[label]: r["rows"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).collect()}
    n = sum(counts.values())
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    spw = n0 / n1 if n1 else None
    rows = [(int(k), int(v), n / (2.0 * v), spw) for k, v in sorted(counts.items()) if k is not None]
    return df.sparkSession.createDataFrame(rows, f"{label} int, rows long, balanced_weight double, scale_pos_weight double")


def with_balanced_weight(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Adds ``n/(2*n_class)`` per row."""
    w = class_weights(df, label).select(label, F.col("balanced_weight").alias(out))
    return df.join(F.broadcast(w), label, "left")


def with_positive_weight(df: DataFrame, label: str = "target", out: str = "weight") -> DataFrame:
    """Adds weight ``n_neg/n_pos`` on positives and 1 on negatives."""
    spw = [r["scale_pos_weight"] for r in class_weights(df, label).collect()]
    w = spw[0] if spw and spw[0] is not None else 1.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(w))).otherwise(F.lit(1.0)))
