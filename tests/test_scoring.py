from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from thinfile.operators import requests as RQ
from thinfile.operators import reviews as RV
from thinfile.operators import scoring as S
from thinfile.operators import shopping as SH

REQ_SCHEMA = (
    "write_id long, written_at timestamp, borrower_id string, kind string, name string, is_business boolean, "
    "answers array<string>, status string"
)


def _req(spark, rows):
    return spark.createDataFrame(rows, REQ_SCHEMA)


def test_questionnaire_alternating_answers(spark):
    ts = dt.datetime(2025, 1, 1)
    answers = [str(i % 2) for i in range(15)]
    df = _req(spark, [(1, ts, "b1", "submit", "A", False, answers, None)])
    valid = RQ.validate_requests(df).where("valid")
    psych = S.psychometric_score(valid).first()
    assert (psych.discipline_sum, psych.risk_sum, psych.intent_sum) == (112, 49, 92)
    assert (psych.discipline, psych.risk_attitude, psych.repayment_intent) == (88, 46, 84)
    assert psych.composite == pytest.approx(0.78)
    core = S.core_score(S.psychometric_score(valid)).first()
    assert core.core_score == 768 and core.modifier == 22
    assert S.dimension_maxima() == (128, 107, 110)


def test_validation_reasons_in_order(spark):
    ts = dt.datetime(2025, 1, 1)
    ok = ["1"] * 15
    rows = [
        (1, ts, "a", "submit", "x", False, None, None),
        (2, ts, "b", "submit", "x", False, ["1"] * 14, None),
        (3, ts, "c", "submit", "x", False, ok[:3] + ["4"] + ok[4:6] + ["x"] + ok[7:], None),
        (4, ts, "d", "submit", "x", False, [" 2 "] + ok[1:], None),
        (5, ts, "e", "submit", "x", False, ok[:9] + [None] + ok[10:], None),
    ]
    got = {r.write_id: r for r in RQ.validate_requests(_req(spark, rows)).collect()}
    assert got[1].reason == "missing" and got[1].bad_index is None
    assert got[2].reason == "length"
    assert got[3].reason == "value" and got[3].bad_index == 3
    assert got[4].valid and got[4].answers_int[0] == 2
    assert got[5].reason == "value" and got[5].bad_index == 9


def test_upsert_last_write_wins_and_patch_rules(spark):
    def t(h):
        return dt.datetime(2025, 1, 1, h)

    # made-up borrowers and names for the test
    rows = [
        (1, t(1), "a", "status", None, None, None, "Approve"),  # before any submit: rejected
        (2, t(2), "a", "submit", "Ann", True, None, "Review"),
        (3, t(3), "a", "status", None, None, None, "approved"),  # invalid spelling: rejected
        (4, t(4), "a", "status", None, None, None, "Reject"),
        (5, t(5), "b", "submit", "Bo", False, None, "Review"),
        (6, t(6), "b", "submit", "Bob", False, None, "Review"),
    ]
    store = {r.borrower_id: r for r in RQ.upsert_applications(_req(spark, rows)).collect()}
    a, b = store["a"], store["b"]
    assert a.status == "Reject" and a.accepted_writes == 2 and a.loan_amount == 150000.0
    assert a.updated_at == t(4) and a.submitted_at == t(2)
    assert b.name == "Bob" and b.status == "Review" and b.loan_amount == 35000.0
    rejected = {r.write_id: r.reason for r in RQ.rejected_writes(_req(spark, rows)).collect()}
    assert rejected == {1: "unknown_application", 3: "invalid_status"}


def test_shopping_sub_score_check(spark):
    base = dt.datetime(2025, 1, 1)
    days = [0, 30, 60, 100, 141]
    amounts = [1500.0, 850.0, 2200.0, 680.0, 1100.0]
    cats = ["a", "b", "c", "d", "a"]
    rows = [
        (i, "b1", base + dt.timedelta(days=d), base, None, "delivered", amt, c, 5, False)
        for i, (d, amt, c) in enumerate(zip(days, amounts, cats))
    ]
    schema = (
        "order_id long, borrower_id string, purchased_at timestamp, estimated_at timestamp, delivered_at timestamp, "
        "order_status string, amount double, category string, review_score int, was_late boolean"
    )
    orders = spark.createDataFrame(rows, schema)
    consenting = spark.createDataFrame([("b1", None), ("b2", None)], "borrower_id string, granted_at timestamp")
    got = {r.borrower_id: r for r in SH.ecommerce_score(orders, consenting).collect()}
    r = got["b1"]
    assert (r.frequency_band, r.cv_band, r.category_band, r.dispute_band) == (75, 25, 95, 90)
    assert r.sub_score == 70 and r.contributing
    assert got["b2"].sub_score == 0 and not got["b2"].contributing


def test_review_sub_score_check(spark):
    ratings = [4.0, 5.0, 3.0, 5.0, 4.0]
    rows = [(i, "m1", dt.date(2025, 1, 1 + i), r, "great friendly service") for i, r in enumerate(ratings)]
    reviews = spark.createDataFrame(rows, "review_id long, borrower_id string, review_date date, rating double, text string")
    eligible = spark.createDataFrame([("m1",)], "borrower_id string")
    r = RV.merchant_score(reviews, eligible).first()
    assert (r.rating_band, r.sentiment_band, r.volume_band, r.dispute_band) == (65, 95, 10, 90)
    assert r.sub_score == 71


def test_tokens_split_accented_words(spark):
    # made-up review text for the test
    df = spark.createDataFrame([(1, "b", "Café GREAT, great!! bad_day 2nd"), (2, "b", "")], "review_id long, borrower_id string, text string")
    got = {r.review_id: r for r in RV.review_sentiment(df).collect()}
    assert got[1].positives == 1 and got[1].negatives == 0 and got[1].sentiment == 1.0
    assert got[2].sentiment == 0.0


def test_composite_checks(spark):
    core = spark.createDataFrame([("a", 768), ("b", 768), ("c", 768)], "borrower_id string, core int")
    shop = spark.createDataFrame([("b", 70, True), ("c", 70, True)], "borrower_id string, sub_score int, contributing boolean")
    merch = spark.createDataFrame([("c", 71, True), ("a", 90, False)], "borrower_id string, sub_score int, contributing boolean")
    got = {r.borrower_id: r for r in S.composite_score(core, {"shop": shop, "merchant": merch}).collect()}
    assert got["a"].final_score == 768 and got["a"].confidence == 55
    assert got["b"].final_score == 756 and got["b"].confidence == 72
    assert got["c"].final_score == 750 and got["c"].confidence == 85 and got["c"].confidence_label == "High"


def test_pdo_and_platt_checks(spark):
    df = spark.createDataFrame([(1, 0.25), (2, 1 / 7), (3, 0.5), (4, 0.0), (5, 1.0)], "sk_id_curr long, p double")
    got = {r.sk_id_curr: r for r in S.pdo_score(df).collect()}
    assert [got[i].score for i in (1, 2, 3)] == [600, 650, 521]
    assert got[4].score == 900 and got[4].score_raw is None
    assert got[5].score == 300
    pl = {r.sk_id_curr: r for r in S.apply_platt(df).collect()}
    assert round(pl[3].p_cal, 4) == 0.1200 and pl[3].score == 664


def test_risk_tier_floors(spark):
    df = spark.createDataFrame([(1, 750), (2, 749), (3, 600), (4, 599)], "write_id long, core_score int")
    got = {r.write_id: r for r in S.risk_tier(df).collect()}
    assert got[1].tier == "A+" and got[2].tier == "A" and got[3].tier == "B" and got[4].tier == "C"
    assert got[3].eligible and not got[4].eligible and got[4].credit_limit == 0.0


def test_half_up_rounding(spark):
    from thinfile.functions.columns import half_up

    got = [r[0] for r in spark.createDataFrame([(-2.5,), (2.5,), (70.5,)], "x double").select(half_up(F.col("x"))).collect()]
    assert got == [-2, 3, 71]
    assert math.floor(-2.5 + 0.5) == -2
