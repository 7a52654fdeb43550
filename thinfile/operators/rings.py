"""Groups of borrowers tied together by what they share in identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.components import connected_components
from thinfile.operators.identity import PAN_PATTERN, normalised_number


def fraud_rings(attempts: DataFrame) -> DataFrame:
    """Borrowers linked by a device or tax id, directly or through others.

    Each shared device or tax id links its users to the first of them, so a
    widely shared one adds as many links as it has users, not all pairs.
    Malformed tax ids and null values link nobody.
    """
    pan = normalised_number(F.col("pan"))
    marks = F.array(
        F.struct(F.lit("device").alias("kind"), F.col("device").alias("value")),
        F.struct(F.lit("pan").alias("kind"), F.when(pan.rlike(PAN_PATTERN), pan).alias("value")),
    )
    used = attempts.select("borrower_id", F.explode(marks).alias("m")).select("borrower_id", "m.kind", "m.value")
    used = used.where("borrower_id is not null and value is not null").distinct()
    shared = used.groupBy("kind", "value").agg(F.min("borrower_id").alias("first"), F.count("*").alias("users")).where("users > 1").checkpoint()
    links = used.join(shared, ["kind", "value"]).select(F.col("borrower_id").alias("a"), F.col("first").alias("b"))
    members = connected_components(links).select(F.col("node").alias("borrower_id"), F.col("component").alias("ring_id"))
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    marks_of = shared.join(members, shared["first"] == members["borrower_id"]).groupBy("ring_id")
    counts = marks_of.agg(F.count_if(F.col("kind") == "device").alias("shared_devices"), F.count_if(F.col("kind") == "pan").alias("shared_pans"))
    return members.join(sizes.join(counts, "ring_id"), "ring_id").select("borrower_id", "ring_id", "ring_size", "shared_devices", "shared_pans")
