"""Model inputs, plausibility rules and score parts derived from an application's signals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thinfile.operators import applicant as A
from thinfile.operators import sampling as SM
from thinfile.operators import scoring as S
from thinfile.sources.tables import Tables

SIGNALS = ("mobile", "upi", "geo", "psychometric", "ecommerce", "salary_consistency", "failed_tx", "merchant_diversity")


def application(spark, final_score=720, **ratings):
    signals = F.struct(*[F.struct(F.lit(ratings.get(s)).cast("double").alias("rating")).alias(s) for s in SIGNALS])
    return spark.range(1).select(F.lit("b").alias("borrower_id"), signals.alias("signals"), F.lit(final_score).alias("final_score"), F.lit(12.0).alias("apr"), F.lit(100000.0).alias("loan_amount"))


def test_applicant_record_from_signals(spark):
    r = A.signals_to_applicant(application(spark, mobile=90, geo=41, psychometric=80, salary_consistency=70, failed_tx=10)).first()
    assert (r.days_birth, r.days_employed, r.amt_income_total, r.amt_annuity, r.amt_goods_price) == (-365 * 46, -1825, 250000, 1000, 95000)
    assert (r.ext_source_1, r.ext_source_2, r.ext_source_3) == pytest.approx((0.7, 0.75, 0.65))
    assert (r.flag_document_sum, r.region_rating_client) == (4, 2)
    assert (r.amt_req_credit_bureau_week, r.amt_req_credit_bureau_mon) == (3, 5)
    assert (r.name_income_type, r.name_education_type, r.name_housing_type) == ("Working", "Higher education", "Rented apartment")
    plain = A.signals_to_applicant(application(spark, final_score=900, geo=0)).first()
    assert (plain.days_birth, plain.days_employed, plain.ext_source_2, plain.name_income_type) == (-365 * 40, 365243, 1, "Unemployed")


def test_applicant_record_has_all_that_the_credit_model_requires(spark):
    record = A.signals_to_applicant(application(spark)).withColumnRenamed("borrower_id", "sk_id_curr")
    record = record.withColumns({c: F.lit(0) for c in A.DOCUMENT_FLAGS})
    assert A.validate_applicants(record).first().valid


def test_ratings_are_places_among_known_applicants(spark):
    known = spark.range(101).select(*[(F.col("id") * (i + 1)).cast("double").alias(f) for i, f in enumerate(A.ALL_FEATURES)])
    deciles = A.feature_deciles(known)
    scale = {f: i + 1 for i, f in enumerate(A.ALL_FEATURES)}
    assert deciles["savings_ratio"] == [10 * i * scale["savings_ratio"] for i in range(11)]
    none = A.signals_to_features(application(spark, mobile=0), deciles).first().asDict()
    assert none == {"borrower_id": "b", **{f: 50 * scale[f] for f in A.ALL_FEATURES}}
    r = A.signals_to_features(application(spark, upi=73, failed_tx=80, psychometric=100, ecommerce=100), deciles).first()
    told = {"cash_flow_stability": 73, "failed_tx_ratio": 20, "savings_ratio": 100, "spending_ratio": 0, "merchant_diversity": 50}
    assert {f: r[f] for f in told} == {f: pytest.approx(place * scale[f]) for f, place in told.items()}


FIGURES = "input_id long, entered_at timestamp, borrower_id string, upi_monthly double, bills_paid int, location string, shopping string, gst_rating double, share_upi boolean, share_bills boolean, share_location boolean, share_shopping boolean, share_gst boolean"


def test_breakdown_adds_up_to_the_final_score(spark):
    core = spark.createDataFrame([("a", 768), ("b", 768), ("c", 400)], "borrower_id string, core int")
    sub = lambda *rows: spark.createDataFrame(rows, "borrower_id string, sub_score int, contributing boolean")
    subs = {"shop": sub(("a", 70, True), ("b", 70, True), ("c", 10, False)), "merchant": sub(("b", 71, True)), "behaviour": sub(("x", 1, True))}
    blend = S.composite_score(core, subs)
    parts = S.score_breakdown(blend)
    whole = parts.groupBy("borrower_id").agg(F.sum("weight").alias("w"), F.sum("points").alias("p"), F.count("*").alias("n"))
    got = {r.borrower_id: r for r in whole.join(blend, "borrower_id").collect()}
    assert {k: (r.final_score, r.n) for k, r in got.items()} == {"a": (756, 2), "b": (750, 3), "c": (400, 1)}
    for r in got.values():
        assert r.w == pytest.approx(1) and int(r.p + 0.5) == r.final_score and r.n == r.sources


def test_training_encodings_ignore_held_out_labels(spark, sf):
    apps = Tables(spark, sf).applicants.select("sk_id_curr", "target", *A.CATEGORIES)
    parts = SM.stratified_split(apps).checkpoint()
    turned = parts.withColumn("target", F.when(F.col("split") == "train", F.col("target")).otherwise(1 - F.col("target")))
    encode = lambda rows: {r.sk_id_curr: r for r in A.target_encode_split(rows).collect()}
    before, after = encode(parts), encode(turned)
    assert before == after and len(before) == apps.count()


def test_serving_features_keep_ratios_and_know_unemployment(spark, sf):
    one = Tables(spark, sf).applicants.limit(1).withColumns({
        "amt_income_total": F.lit(1000.0), "amt_credit": F.lit(90000.0), "amt_goods_price": F.lit(270000.0), "days_employed": F.lit(365243.0), "name_income_type": F.lit("Unemployed"),
    })
    r = A.applicant_features(one, "serving").first()
    assert (r.credit_income_ratio, r.goods_price_ratio, r.salary_consistency) == pytest.approx((90, 3, 0.04))
