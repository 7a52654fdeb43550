"""Prediction logs and streams that write them: each prediction once, whatever is repeated."""

from __future__ import annotations

import glob
import math

from pyspark.sql import functions as F
from test_restarts import rows
from thinfile.plans import credit
from thinfile.streaming import jobs as J


def test_predictions_are_found_by_id(spark, sf, tmp_path):
    found = credit.prediction_lookup(spark, sf, str(tmp_path)).collect()
    ids = {r.audit_id for r in found}
    valid = credit.validate_applicants(spark, sf).where("valid").count()
    assert len(found) == len(ids) == 2 * valid > 0
    shared = {(r.sk_id_curr, r.endpoint, r.model_version, r.input_hash, r.default_prob, r.credit_score) for r in found}
    assert len(shared) == valid and {r.endpoint for r in found} == {"credit/score"}
    for r in found:
        score = 520.7519 + 72.1348 * math.log((1 - r.default_prob) / r.default_prob)
        assert abs(r.credit_score - min(max(score, 300), 900)) <= 0.501
    credit.prediction_lookup(spark, sf, str(tmp_path))  # both runs again
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == len(found)
    assert credit.AU.look_up(log, spark.createDataFrame([("unknown",)], "audit_id string")).count() == 0


def test_late_attempts_change_decisions_and_on_time_ones_are_decided_once(spark, tmp_path):
    # made-up attempts: two borrowers, one of them with an attempt that arrives a day late
    start = 1_700_000_000
    files = [[(1, "a", 0), (2, "a", 60), (3, "b", 0)], [(4, "a", 90_000), (5, "b", 90_010)], [(6, "a", 30), (7, "a", 90), (8, "a", 180_000)], [(9, "b", 270_000)]]
    path, out, every = str(tmp_path / "kyc_attempts.parquet"), str(tmp_path / "out"), []
    for part in files:
        made = spark.createDataFrame([(i, who, start + s) for i, who, s in part], "attempt_id long, borrower_id string, at long")
        made.select("attempt_id", "borrower_id", F.timestamp_seconds("at").alias("ts")).coalesce(1).write.mode("append").parquet(path)
        every += part
        streamed = J.stream_throttle(spark, str(tmp_path), out)
        assert rows(streamed) == rows(J.throttle_audit(spark, str(tmp_path)), streamed.columns)
    refused = {(r.attempt_id, r.mode) for r in streamed.where("not allowed").collect()}
    assert refused == {(7, "sliding")}
    written = spark.read.parquet(f"{out}/decisions").groupBy("attempt_id", "mode").count()
    assert {r.attempt_id for r in written.where("count > 1").collect()} <= {1, 2, 4}  # those of the late attempt's borrower
