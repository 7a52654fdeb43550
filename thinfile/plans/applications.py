"""Jobs over the live borrower data: consent, shopping, reviews, the
application store, scoring, fraud, identity and the loan book."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.operators import consent as C
from thinfile.operators import fraud as FR
from thinfile.operators import identity as ID
from thinfile.operators import portfolio as P
from thinfile.operators import requests as RQ
from thinfile.operators import reviews as RV
from thinfile.operators import scoring as S
from thinfile.operators import shopping as SH
from thinfile.session import job_output_dir, materialised, table_path, write_table
from thinfile.sources.tables import Tables


# ---------------------------------------------------------------- consent
def consent_state(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    st = C.consent_state(t.consent_log, as_of)
    rej = C.rejected_events(t.consent_log, as_of).agg(F.count(F.lit(1)).alias("rejected_unknown_source"))
    write_table(rej, table_path(job_output_dir(spark, "consent_state", out_dir), "rejected_count"))
    return st


def rejected_consent_count(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return C.rejected_events(Tables(spark, folder).consent_log, as_of).agg(
        F.count(F.lit(1)).alias("rejected_unknown_source")
    )


def fetches_without_consent(spark: SparkSession, folder: str) -> DataFrame:
    return C.fetches_without_consent(Tables(spark, folder).consent_log)


def consent_gate(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Shopping rows of consenting borrowers; the fetch events are appended
    to a fetch log under ``out_dir``."""
    t = Tables(spark, folder)
    released, log = C.consent_gate(t.shop_orders, t.consent_log, "ecommerce", as_of)
    d = job_output_dir(spark, "consent_gate", out_dir)
    write_table(log, table_path(d, "fetch_log"), mode="append")
    return released


def review_gate(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Reviews of consenting businesses; the fetch events are appended to a
    fetch log under ``out_dir``."""
    t = Tables(spark, folder)
    biz = RQ.upsert_applications(t.loan_requests).where(F.col("is_business"))
    released, log = C.consent_gate(t.merchant_reviews, t.consent_log, "merchantRatings", as_of, biz)
    write_table(log, table_path(job_output_dir(spark, "review_gate", out_dir), "fetch_log"), mode="append")
    return released


# ---------------------------------------------------------------- shopping
def _order_features(spark, folder):
    return SH.order_features(Tables(spark, folder).shop_orders)


def purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return _order_features(spark, folder).select("borrower_id", "orders", "span_days", "purchase_frequency")


def order_value_cv(spark: SparkSession, folder: str) -> DataFrame:
    return _order_features(spark, folder).select("borrower_id", "order_value_cv")


def category_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return _order_features(spark, folder).select("borrower_id", "category_diversity")


def order_dispute_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _order_features(spark, folder).select("borrower_id", "disputed", "order_dispute_ratio")


def ecommerce_sub_scores(spark: SparkSession, folder: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, folder)
    ok = C.consented_borrowers(t.consent_log, "ecommerce", as_of)
    return SH.ecommerce_score(t.shop_orders, ok), C.fetch_events(ok, "ecommerce", as_of)


def ecommerce_score(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    scores, log = ecommerce_sub_scores(spark, folder, as_of)
    write_table(log, table_path(job_output_dir(spark, "ecommerce_score", out_dir), "fetch_log"), mode="append")
    return scores


def ecommerce_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return SH.ecommerce_calibration(Tables(spark, folder).shop_orders)


def ecommerce_calibration_approx(spark: SparkSession, folder: str) -> DataFrame:
    return SH.ecommerce_calibration(Tables(spark, folder).shop_orders, approx=True)


# ---------------------------------------------------------------- reviews
def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return RV.review_sentiment(Tables(spark, folder).merchant_reviews).drop("_has_text")


def review_dispute_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return RV.review_dispute_ratio(Tables(spark, folder).merchant_reviews)


def rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return RV.rating_trend(Tables(spark, folder).merchant_reviews)


def merchant_sub_scores(spark: SparkSession, folder: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, folder)
    biz = RQ.upsert_applications(t.loan_requests).where(F.col("is_business")).select("borrower_id")
    ok = C.consented_borrowers(t.consent_log, "merchantRatings", as_of).join(biz, "borrower_id", "left_semi")
    return RV.merchant_score(t.merchant_reviews, ok), C.fetch_events(ok, "merchantRatings", as_of)


def merchant_score(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    scores, log = merchant_sub_scores(spark, folder, as_of)
    write_table(log, table_path(job_output_dir(spark, "merchant_score", out_dir), "fetch_log"), mode="append")
    return scores


def merchant_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return RV.merchant_calibration(Tables(spark, folder).merchant_reviews)


def merchant_calibration_approx(spark: SparkSession, folder: str) -> DataFrame:
    return RV.merchant_calibration(Tables(spark, folder).merchant_reviews, approx=True)


# ---------------------------------------------------------------- requests
def validate_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    v = RQ.validate_requests(Tables(spark, folder).loan_requests)
    d = job_output_dir(spark, "validate_requests", out_dir)
    write_table(v.where(F.col("valid")), table_path(d, "valid"))
    write_table(v.where(~F.col("valid")), table_path(d, "rejected"))
    return spark.read.schema(v.schema).parquet(table_path(d, "valid")).unionByName(
        spark.read.schema(v.schema).parquet(table_path(d, "rejected"))
    )


def upsert_applications(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Current application store, written as a new snapshot together with
    the rejected writes, and read back."""
    t = Tables(spark, folder)
    store = RQ.upsert_applications(t.loan_requests)
    d = job_output_dir(spark, "applications", out_dir)
    write_table(store, table_path(d, "store"))
    write_table(RQ.rejected_writes(t.loan_requests), table_path(d, "rejected_writes"))
    return spark.read.schema(store.schema).parquet(table_path(d, "store"))


def _psych(requests: DataFrame) -> DataFrame:
    return S.psychometric_score(RQ.validate_requests(requests).where(F.col("valid")))


def psychometric_score(spark: SparkSession, folder: str) -> DataFrame:
    return _psych(Tables(spark, folder).loan_requests)


def core_score(spark: SparkSession, folder: str) -> DataFrame:
    return S.core_score(_psych(Tables(spark, folder).loan_requests))


def risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    return S.risk_tier(S.core_score(_psych(Tables(spark, folder).loan_requests)))


def current_applications(requests: DataFrame) -> DataFrame:
    """Store rows joined to their latest submit (signals, answers, loan
    terms) and that submit's validity, materialised once per input."""
    paths = tuple(requests.inputFiles())
    if paths:
        return materialised(requests.sparkSession, ("current_applications", paths), lambda: _current_applications(requests))
    return _current_applications(requests)


def _current_applications(requests: DataFrame) -> DataFrame:
    store = RQ.upsert_applications(requests)
    sub = RQ.latest_submits(requests).select(
        "borrower_id",
        "write_id",
        "signals",
        "device_count",
        "velocity_mismatch",
        "declared_income",
        "tenure_months",
        "pan",
        "audit_trail",
    )
    valid = RQ.validate_requests(requests).select("write_id", "valid")
    return store.join(sub, "borrower_id", "left").join(valid, "write_id", "left")


def _core_of_current(requests: DataFrame) -> DataFrame:
    cur = current_applications(requests).where(F.col("valid"))
    core = S.core_score(_psych(requests))
    return cur.select("borrower_id", "write_id").join(core.select("write_id", "core_score"), "write_id")


def signal_confidence(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_applications(Tables(spark, folder).loan_requests)
    return P.signal_confidence(cur)


def _fraud_inputs(t: Tables) -> DataFrame:
    cur = current_applications(t.loan_requests)
    kyc = ID.kyc_status(t.kyc_attempts, t.loan_requests).select(
        "borrower_id", (F.col("status") == "verified").alias("kyc_verified")
    )
    j = cur.join(kyc, "borrower_id", "left")
    return j.select("borrower_id", "device_count", "velocity_mismatch", "kyc_verified", *FR.signal_columns("signals"))


def fraud_flags(spark: SparkSession, folder: str) -> DataFrame:
    return FR.fraud_flags(_fraud_inputs(Tables(spark, folder)))


def _fraud_risk(t: Tables) -> DataFrame:
    def build():
        inputs = _fraud_inputs(t)
        return FR.fraud_risk(inputs, FR.fraud_flags(inputs))

    return materialised(t.spark, ("fraud_risk", t.folder), build)


def fraud_risk(spark: SparkSession, folder: str) -> DataFrame:
    return _fraud_risk(Tables(spark, folder))


def _book(t: Tables) -> DataFrame:
    def build():
        store = RQ.upsert_applications(t.loan_requests)
        risk = _fraud_risk(t)
        conf = P.signal_confidence(current_applications(t.loan_requests))
        return P.application_book(store, risk, conf)

    return materialised(t.spark, ("book", t.folder), build)


def application_book(spark: SparkSession, folder: str) -> DataFrame:
    return _book(Tables(spark, folder))


def _terms(t: Tables) -> DataFrame:
    """Loan terms of current applications with a valid latest submit: the
    policy APR and limit of the core score."""
    cur = current_applications(t.loan_requests).where(F.col("valid"))
    tier = S.risk_tier(S.core_score(_psych(t.loan_requests)))
    return cur.join(tier.select("write_id", "apr", "credit_limit"), "write_id").select(
        "borrower_id",
        F.col("loan_amount").alias("principal"),
        "apr",
        "credit_limit",
        F.col("tenure_months").alias("months"),
        F.col("declared_income").alias("income"),
    )


def loan_affordability(spark: SparkSession, folder: str) -> DataFrame:
    return P.loan_affordability(_terms(Tables(spark, folder)))


def amortization_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return P.amortization_schedule(_terms(Tables(spark, folder)))


def loan_offers(spark: SparkSession, folder: str) -> DataFrame:
    return P.loan_offers(_terms(Tables(spark, folder)))


# ---------------------------------------------------------------- identity
def kyc_checks(spark: SparkSession, folder: str) -> DataFrame:
    return ID.kyc_checks(Tables(spark, folder).kyc_attempts)


def kyc_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ID.kyc_status(t.kyc_attempts, t.loan_requests)


def identity_devices(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ID.identity_devices(t.kyc_attempts, RQ.upsert_applications(t.loan_requests))


def shared_device_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return ID.shared_device_borrowers(Tables(spark, folder).kyc_attempts)


def mask_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return ID.mask_identifiers(Tables(spark, folder).kyc_attempts)


def protect_columns(spark: SparkSession, folder: str, secret: str | None = None, mode: str = "GCM", out_dir: str | None = None) -> DataFrame:
    """Encrypted personal columns of identity checks. The protected table is
    written, and the inverse job's result is checked against the original
    columns (mismatch count written beside it). The secret comes from the
    session setting ``thinfile.protect.secret`` unless given; without either,
    the table is encrypted for this run only."""
    secret = secret or spark.conf.get("thinfile.protect.secret", None) or uuid.uuid4().hex
    att = Tables(spark, folder).kyc_attempts
    d = job_output_dir(spark, "protect_columns", out_dir)
    enc = ID.protect_columns(att, secret, mode)
    write_table(enc, table_path(d, "protected"))
    stored = spark.read.schema(enc.schema).parquet(table_path(d, "protected"))
    back = ID.restore_columns(stored, secret, mode)
    orig = att.select("attempt_id", *ID.PROTECTED)
    diff = back.join(orig, "attempt_id", "full_outer").where(
        ~(back["name"].eqNullSafe(orig["name"]) & back["document_number"].eqNullSafe(orig["document_number"]) & back["pan"].eqNullSafe(orig["pan"]))
    )
    write_table(diff.agg(F.count(F.lit(1)).alias("mismatches")), table_path(d, "round_trip"))
    return stored


def bureau_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Route of every current application, by what the credit bureau knows of its tax id."""
    t = Tables(spark, folder)
    return ID.bureau_gate(current_applications(t.loan_requests), t.bureau_registry)


def document_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each current application's seven document slots that are filled."""
    t = Tables(spark, folder)
    return P.document_completeness(current_applications(t.loan_requests), t.application_documents)


# ---------------------------------------------------------------- payments
def anomaly_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return FR.anomaly_zscore(Tables(spark, folder).pay_events)


def transaction_window_flags(spark: SparkSession, folder: str) -> DataFrame:
    return FR.transaction_window_flags(Tables(spark, folder).pay_events)


# ---------------------------------------------------------------- audit
def audit_timeline(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Consent, identity-check and application audit events in one table;
    the event counts per log and in total are written beside it."""
    tl = _timeline(spark, folder)
    write_table(audit_counts(tl), table_path(job_output_dir(spark, "audit_timeline", out_dir), "counts"))
    return tl


def _timeline(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    consent = C.distinct_events(t.consent_log).select(
        F.lit("consent").alias("log"), "ts", "borrower_id", F.col("type").alias("event"), F.col("event_id").alias("ref_id")
    )
    kyc = t.kyc_attempts.select(
        F.lit("kyc").alias("log"), "ts", "borrower_id", F.lit("kyc_attempt").alias("event"), F.col("attempt_id").alias("ref_id")
    )
    app = t.loan_requests.select("write_id", "borrower_id", F.explode("audit_trail").alias("e")).select(
        F.lit("application").alias("log"), F.col("e.ts").alias("ts"), "borrower_id", F.col("e.event").alias("event"), F.col("write_id").alias("ref_id")
    )
    return consent.unionByName(kyc).unionByName(app)


def audit_counts(timeline: DataFrame) -> DataFrame:
    """Event counts per log and in total (``log`` null)."""
    return timeline.rollup("log").agg(F.count(F.lit(1)).alias("events"))
