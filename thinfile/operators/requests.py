"""Loan-request write log: validation and the application store.

The store is the result of replaying writes in ``(written_at, write_id)``
order. Because a status patch only needs to know whether a submit came
before it, and the final row only needs the last accepted write, the replay
is two keyed aggregations rather than a sequential scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.operators.identity import trim_ws

STATUSES = ("Approve", "Review", "Reject", "Verify")
QUESTIONS = 15
OPTIONS = 4
BUSINESS_AMOUNT = 150000.0
PERSONAL_AMOUNT = 35000.0


def _answer_ok(x) -> F.Column:
    t = trim_ws(x)
    return x.isNotNull() & t.rlike("^[+-]?[0-9]{1,9}$") & t.cast("int").between(0, OPTIONS - 1)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Checks in order: answers present, 15 long, each an integer 0-3."""
    sub = requests.where(F.col("kind") == "submit")
    a = F.col("answers")
    bad = F.array_min(F.filter(F.transform(a, lambda x, i: F.when(~_answer_ok(x), i)), lambda v: v.isNotNull()))
    reason = (
        F.when(a.isNull(), F.lit("missing"))
        .when(F.size(a) != QUESTIONS, F.lit("length"))
        .when(bad.isNotNull(), F.lit("value"))
    )
    out = sub.select("write_id", "borrower_id", reason.alias("reason"), bad.alias("_bad"), a.alias("_a"))
    valid = F.col("reason").isNull()
    return out.select(
        "write_id",
        "borrower_id",
        valid.alias("valid"),
        "reason",
        F.when(F.col("reason") == "value", F.col("_bad")).cast("int").alias("bad_index"),
        F.when(valid, F.transform(F.col("_a"), lambda x: trim_ws(x).cast("int"))).alias("answers_int"),
    )


def _order_key() -> F.Column:
    return F.struct("written_at", "write_id")


def classify_writes(requests: DataFrame) -> DataFrame:
    """Every write with ``accepted`` and, for rejected ones, a reason."""
    first_submit = (
        requests.where(F.col("kind") == "submit")
        .groupBy("borrower_id")
        .agg(F.min(_order_key()).alias("_first_submit"))
    )
    w = requests.join(first_submit, "borrower_id", "left")  # a row per borrower, so the planner decides by size
    has_app = F.col("_first_submit").isNotNull() & (_order_key() > F.col("_first_submit"))
    valid_status = F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    reason = (
        F.when(F.col("kind") == "submit", F.lit(None))
        .when(F.col("kind") != "status", F.lit("unknown_kind"))
        .when(~valid_status, F.lit("invalid_status"))
        .when(~has_app, F.lit("unknown_application"))
    )
    return w.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull()).drop(
        "_first_submit"
    )


def upsert_applications(requests: DataFrame) -> DataFrame:
    """Current application per borrower: last write wins."""
    w = classify_writes(requests).where(F.col("accepted"))
    key = _order_key()
    is_submit = F.col("kind") == "submit"
    agg = w.groupBy("borrower_id").agg(
        F.max(F.when(is_submit, F.struct("written_at", "write_id", "name", "is_business"))).alias("_sub"),
        F.max(F.struct(key.alias("k"), F.when(is_submit, F.lit("Review")).otherwise(F.col("status")).alias("s"))).alias("_last"),
        F.count(F.lit(1)).alias("accepted_writes"),
    )
    return agg.where(F.col("_sub").isNotNull()).select(
        "borrower_id",
        F.col("_sub.name").alias("name"),
        F.col("_sub.is_business").alias("is_business"),
        F.col("_sub.written_at").alias("submitted_at"),
        F.col("_last.s").alias("status"),
        F.col("_last.k.written_at").alias("updated_at"),
        F.when(F.col("_sub.is_business"), F.lit(BUSINESS_AMOUNT)).otherwise(F.lit(PERSONAL_AMOUNT)).alias("loan_amount"),
        "accepted_writes",
    )


def rejected_writes(requests: DataFrame) -> DataFrame:
    return classify_writes(requests).where(~F.col("accepted")).select(
        "write_id", "written_at", "borrower_id", "kind", "status", F.col("reject_reason").alias("reason")
    )


def latest_submits(requests: DataFrame) -> DataFrame:
    """The latest submit write of each borrower, all columns kept."""
    sub = requests.where(F.col("kind") == "submit")
    latest = sub.groupBy("borrower_id").agg(F.max(_order_key()).alias("_k")).select(
        "borrower_id", F.col("_k.write_id").alias("write_id")
    )
    return sub.join(latest, ["borrower_id", "write_id"], "left_semi")
