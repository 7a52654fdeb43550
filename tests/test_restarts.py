"""Streams that stop, resume and replay, and jobs whose tables change."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from thinfile.operators import identity as ID
from thinfile.operators import requests as RQ
from thinfile.plans import applications as AP
from thinfile.sources.tables import Tables
from thinfile.streaming import jobs as J


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def replay_last_batch(out: str) -> None:
    """Make the stream forget that its last batch was done."""
    last = max(glob.glob(f"{out}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("table, job, batch", [("kyc_attempts", J.stream_device_alerts, J.device_alerts_batch)])
def test_stream_equals_batch_after_stop_new_file_and_replay(spark, sf, tmp_path, table, job, batch):
    events = getattr(Tables(spark, sf), table).orderBy("ts")
    cut = events.agg(F.percentile_approx(F.unix_timestamp("ts"), 0.5)).first()[0]
    path, out = str(tmp_path / f"{table}.parquet"), str(tmp_path / "out")
    events.where(F.unix_timestamp("ts") < cut).coalesce(1).write.parquet(path)
    first = rows(job(spark, str(tmp_path), out_dir=out))
    assert rows(job(spark, str(tmp_path), out_dir=out)) == first
    events.where(F.unix_timestamp("ts") >= cut).coalesce(1).write.mode("append").parquet(path)
    again = job(spark, str(tmp_path), out_dir=out)
    whole = batch(spark.read.parquet(path))
    assert rows(again) == rows(whole, again.columns)
    if table == "kyc_attempts":
        alerts = rows(spark.read.parquet(f"{out}/alerts"), ["identity_hash"])
        assert len(alerts) == whole.where("alert").count()
    replay_last_batch(out)
    assert rows(job(spark, str(tmp_path), out_dir=out)) == rows(whole, again.columns)
    if table == "kyc_attempts":
        assert rows(spark.read.parquet(f"{out}/alerts"), ["identity_hash"]) == alerts


def test_changed_tables_give_new_results(spark, sf, tmp_path):
    requests = Tables(spark, sf).loan_requests
    for name in set(os.listdir(sf)) - {"loan_requests.parquet"}:
        os.symlink(f"{sf}/{name}", tmp_path / name)
    path = str(tmp_path / "loan_requests.parquet")
    requests.write.parquet(path)
    before = AP.fraud_risk(spark, str(tmp_path)).count()
    requests.where("write_id % 3 = 0").write.mode("overwrite").parquet(path)
    after = AP.fraud_risk(spark, str(tmp_path)).count()
    assert after == AP.current_applications(spark.read.parquet(path)).count() < before


def test_answers_may_have_any_white_space_around_them(spark):
    answers = ["\t2", " 1\n", *["0"] * 13]
    df = spark.createDataFrame([(1, "b", "submit", answers)], "write_id long, borrower_id string, kind string, answers array<string>")
    assert RQ.validate_requests(df).first().answers_int[:2] == [2, 1]


@pytest.mark.parametrize("mode", ["GCM", "CBC"])
def test_another_key_restores_nothing(spark, mode):
    # made-up names
    df = spark.createDataFrame([(i, f"Name {i}", None, "x") for i in range(600)], "attempt_id long, name string, document_number string, pan string")
    sealed = ID.protect_columns(df, "one", mode)
    assert rows(ID.restore_columns(sealed, "one", mode)) == rows(df)
    assert ID.restore_columns(sealed, "two", mode).where("name is not null or pan is not null").count() == 0
